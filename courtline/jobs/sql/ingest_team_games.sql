-- uses: logged_team_lines
SELECT DISTINCT ON (game_id, team_id) * EXCLUDE (payload_id, asked_for, listed_at)
FROM logged_team_lines WHERE game_date = asked_for
ORDER BY fetched_at DESC, payload_id DESC, listed_at
