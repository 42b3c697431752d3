-- uses: player_means
WITH remembered AS (
  SELECT *, list({amount: amount, season: season_start_year}) OVER (
           PARTITION BY player_id, stat ORDER BY game_date, game_id
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
         ) AS history
  FROM player_means
), means AS (
  SELECT *, list_avg([g.amount FOR g IN history IF g.season = history[-1].season]) AS limited_mean
  FROM remembered
)
PIVOT (
  SELECT game_id, player_id, game_date, stat,
         [coalesce(x + 0, 0)
        FOR x IN [recent_mean, limited_mean, round(limited_mean - recent_mean, 9)]]
           AS features
  FROM means
)
ON stat IN ('mins', 'fgm', 'fga', 'fg_pct', 'fgthree_m', 'fgthree_a', 'fgthree__pct', 'ftm', 'fta',
            'ft_pct', 'oreb', 'dreb', 'reb', 'ast', 'stl', 'blk', 'turnovers', 'pf', 'pts',
            'plus_minus')
USING first(features) AS form
