-- uses: team_lines, team_means
WITH form AS (
  PIVOT team_means
  ON stat IN ('mins', 'fgm', 'fga', 'fg_pct', 'fgthree_m', 'fgthree_a', 'fgthree__pct', 'ftm',
              'fta', 'ft_pct', 'oreb', 'dreb', 'reb', 'ast', 'stl', 'blk', 'tov', 'pf', 'pts',
              'plus_minus')
  USING first(form_before) AS form GROUP BY game_id, team_id
), games AS (
  SELECT game_id, team_id, team, team_name, game_date, matchup, wl,
         year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year,
         coalesce(COLUMNS(* EXCLUDE (game_id, team_id, team, team_name, game_date, matchup, wl,
                                     loaded_at)), 0) AS '\0'
  FROM team_lines
)
FROM games JOIN form USING (game_id, team_id)
