-- uses: team_lines
WITH sides AS (
  SELECT * EXCLUDE (team_name, matchup, loaded_at) FROM team_lines
), opposing AS (
  SELECT game_id, COLUMNS(* EXCLUDE (game_id, game_date)) AS '\0_opponent' FROM sides
)
SELECT game_id, team_id, team_id_opponent, game_date,
       * EXCLUDE (game_id, team_id, team_id_opponent, game_date)
FROM sides JOIN opposing USING (game_id) WHERE team_id != team_id_opponent
