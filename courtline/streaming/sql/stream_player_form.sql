-- uses: player_means
PIVOT (
  SELECT DISTINCT ON (player_id, stat) player_id, game_id AS last_game_id,
         game_date AS last_game_date, season_start_year, season_games + 1 AS season_games,
         stat, form_after
  FROM player_means ORDER BY game_date DESC, game_id DESC
)
ON stat IN ('mins', 'pts', 'reb', 'ast', 'fgthree_m')
USING first(form_after[1]) AS three_gm_avg, first(form_after[2]) AS season,
      first(form_after[3]) AS momentum
