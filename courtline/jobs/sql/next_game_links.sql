-- uses: played_games, closing_lines, day_results
WITH lines AS (
  SELECT game_id, player_id, line
  FROM closing_lines JOIN day_results USING (market, player_key, game_date) WHERE market = 'points'
)
SELECT game_id, player_id, game_date, pts, lead(game_id) OVER career AS next_game_id,
       lead(game_date) OVER career AS next_game_date, line, lead(line) OVER career AS next_line
FROM played_games LEFT JOIN lines USING (game_id, player_id)
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
