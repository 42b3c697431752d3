-- uses: played_games
WITH numbered AS (
  SELECT game_id, player_id, game_date,
         row_number() OVER (ORDER BY game_date, game_id, player_id) AS "position",
         if("position" <= 4 * count(*) OVER () // 5, 'train', 'test') AS split
  FROM played_games
)
SELECT *, if(bool_or(split = 'test') OVER (PARTITION BY game_date), 'test', 'train') AS day_split
FROM numbered
