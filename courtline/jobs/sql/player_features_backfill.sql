-- uses: played_games, player_form
SELECT game_id, player_id, replace(strip_accents(player), '.', '') AS player, team, game_date,
       season_start_year || '-' || (season_start_year + 1) AS season, season_start_year,
       games.* EXCLUDE (game_id, player_id, player, team, game_date, season_start_year, player_key),
       COLUMNS('_form$')
FROM played_games AS games JOIN player_form USING (game_id, player_id)
WHERE moment = 'form_before'
