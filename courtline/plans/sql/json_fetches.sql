-- The distinct JSON fetches of all feeds, and whether each has the shape of its feed.
WITH fetches AS (
  SELECT 'box_payloads' AS source_table, payload_id, 'box' AS feed, game_date, fetched_at, body
  FROM box_payloads
  UNION SELECT 'league_payloads', * FROM league_payloads
  UNION SELECT 'odds_payloads', * FROM odds_payloads
)
SELECT *, if(json_valid(body), body, NULL)::JSON AS doc,
       coalesce(CASE source_table || '/' || feed
         WHEN 'box_payloads/box' THEN json_type(doc, '$.boxScoreTraditional') = 'OBJECT'
         WHEN 'league_payloads/scoreboard' THEN json_type(doc, '$.resultSets') = 'ARRAY'
         WHEN 'league_payloads/team_log' THEN json_type(doc, '$.resultSets') = 'ARRAY'
         WHEN 'odds_payloads/events' THEN json_type(doc) = 'ARRAY'
         WHEN 'odds_payloads/odds' THEN json_type(doc, '$.bookmakers') = 'ARRAY'
       END, false) AS readable
FROM fetches
