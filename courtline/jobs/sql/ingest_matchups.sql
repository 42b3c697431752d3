-- uses: json_fetches, result_rows
WITH newest AS (
  SELECT payload_id, max(fetched_at) AS fetched_at
  FROM json_fetches WHERE feed = 'scoreboard' AND readable GROUP BY payload_id
)
SELECT DISTINCT ON (game_date, game_id) asked_for AS game_date, cell['GAME_ID'] AS game_id,
       try_cast(cell['GAME_SEQUENCE'] AS INT) AS game_sequence,
       try_cast(cell['HOME_TEAM_ID'] AS BIGINT) AS home_team_id,
       try_cast(cell['VISITOR_TEAM_ID'] AS BIGINT) AS visitor_team_id,
       cell['GAME_STATUS_TEXT'] AS game_status_text
FROM result_rows JOIN newest USING (payload_id, fetched_at)
WHERE game_id IS NOT NULL
ORDER BY fetched_at DESC, payload_id DESC, listed_at
