-- uses: classifier_inputs
WITH moments AS (
  SELECT feature, avg(amount) AS mean, stddev_pop(amount) AS deviation
  FROM classifier_inputs WHERE split = 'train' GROUP BY feature
), scaled AS (
  SELECT player_key, game_date, split, feature,
         (amount - mean) / if(deviation < 0.000000001, 1, deviation) AS z
  FROM classifier_inputs LEFT JOIN moments USING (feature)
), packed AS (
  SELECT player_key, game_date, list(z ORDER BY feature DESC) AS scores,
         regexp_replace(feature, '_(three_gm_avg|season|momentum)$', '') AS stat
  FROM scaled GROUP BY ALL
)
FROM (PIVOT scaled ON feature IN ('line', 'over_price', 'under_price', 'edge') USING first(z))
JOIN (
  PIVOT packed
  ON stat IN ('mins', 'fgm', 'fga', 'fg_pct', 'fgthree_m', 'fgthree_a', 'fgthree__pct', 'ftm',
              'fta', 'ft_pct', 'oreb', 'dreb', 'reb', 'ast', 'stl', 'blk', 'turnovers', 'pf', 'pts',
              'plus_minus')
  USING first(scores) AS form
) USING (player_key, game_date)
