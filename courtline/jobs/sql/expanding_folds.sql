-- uses: played_games
WITH numbered AS (
  SELECT game_id, player_id, row_number() OVER (ORDER BY game_date, game_id, player_id) - 1 AS i,
         count(*) OVER () AS n, n // 6 AS t
  FROM played_games
)
SELECT fold::INT AS fold, game_id, player_id, if(i < n - (5 - fold) * t, 'train', 'test') AS role
FROM (SELECT *, unnest(range(5)) AS fold FROM numbered)
WHERE t > 0 AND i < n - (4 - fold) * t
