-- The rows of each first result set, as maps from upper-cased header to cell.
-- uses: result_sets
SELECT payload_id, feed, game_date AS asked_for, fetched_at, listed_at,
       map_from_entries([(name, cells[list_position(names, name)])
                         FOR name IN list_distinct(names)]) AS cell
FROM (
  SELECT *, [upper(header) FOR header IN headers] AS names,
         unnest(whole_rows) AS cells, generate_subscripts(whole_rows, 1) AS listed_at
  FROM result_sets WHERE set_index = 0
)
