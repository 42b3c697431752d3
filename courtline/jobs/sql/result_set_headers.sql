-- uses: result_sets
WITH listed AS (
  SELECT *, unnest(headers) AS header_text, generate_subscripts(headers, 1) AS place
  FROM result_sets
), spelled AS (
  SELECT *, replace(replace(lower(header_text), '%', '_pct'), '3', 'three_') AS spelling
  FROM listed WHERE header_text IS NOT NULL
)
SELECT feed, set_index,
       CASE spelling WHEN 'to' THEN 'turnovers' WHEN 'team_abbreviation' THEN 'team'
                     WHEN 'player_name' THEN 'player' ELSE spelling END AS column_name,
       count(DISTINCT (payload_id, fetched_at)) AS payloads,
       sum(len(whole_rows))::BIGINT AS cells,
       sum(len([1 FOR cell IN whole_rows IF cell[place] IS NULL]))::BIGINT AS null_cells,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM spelled GROUP BY ALL
