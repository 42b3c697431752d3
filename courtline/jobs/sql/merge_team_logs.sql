-- uses: team_lines, logged_team_lines
WITH landed AS (
  SELECT DISTINCT ON (game_id, team_id) * EXCLUDE (payload_id, asked_for, listed_at)
  FROM logged_team_lines ORDER BY fetched_at DESC, payload_id DESC, listed_at
), different AS (
  SELECT * EXCLUDE (fetched_at) FROM landed EXCEPT SELECT * EXCLUDE (loaded_at) FROM team_lines
)
SELECT DISTINCT ON (game_id, team_id) * EXCLUDE (is_landed),
       CASE WHEN NOT is_landed THEN 'kept'
            WHEN count(*) OVER (PARTITION BY game_id, team_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS is_landed FROM team_lines
      UNION ALL SELECT *, true FROM landed SEMI JOIN different USING (game_id, team_id))
ORDER BY loaded_at DESC, is_landed
