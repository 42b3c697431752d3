-- uses: player_lines
WITH lines AS (
  SELECT game_id, player_id,
         if(row_number() OVER (ORDER BY game_date, game_id, player_id) <= 4 * count(*) OVER () // 5,
            'train', 'test') AS split,
         split_part(clock, ':', 1)::DOUBLE + split_part(clock, ':', 2)::DOUBLE / 60 AS mins,
         * EXCLUDE (game_id, player_id, player, team, game_date, mins, loaded_at, clock)
  FROM (SELECT *, replace(mins, '.000000', '') AS clock FROM player_lines)
  WHERE game_date IS NOT NULL AND regexp_full_match(clock, '\d+:\d+')
), cells AS (
  SELECT *,
         coalesce(amount, avg(amount) FILTER (split = 'train') OVER (PARTITION BY stat)) AS filled
  FROM lines UNPIVOT INCLUDE NULLS (amount FOR stat IN (* EXCLUDE (game_id, player_id, split)))
)
FROM (
  PIVOT cells
  ON stat IN ('mins', 'fgm', 'fga', 'fg_pct', 'fgthree_m', 'fgthree_a', 'fgthree__pct', 'ftm',
              'fta', 'ft_pct', 'oreb', 'dreb', 'reb', 'ast', 'stl', 'blk', 'turnovers', 'pf', 'pts',
              'plus_minus')
  USING first(filled) GROUP BY game_id, player_id, split
)
JOIN (SELECT game_id, player_id, (count(filled) - count(amount))::INT AS imputed
      FROM cells GROUP BY ALL) USING (game_id, player_id)
