-- Every result set of the league's readable fetches, without its ragged rows.
-- uses: json_fetches
SELECT payload_id, feed, game_date, fetched_at, (place - 1)::INT AS set_index,
       json_extract_string(result_set, '$.headers[*]') AS headers,
       [json_extract_string(cells, '$[*]') FOR cells IN json_extract(result_set, '$.rowSet[*]')
        IF json_array_length(cells) = len(headers)] AS whole_rows
FROM (FROM json_fetches WHERE source_table = 'league_payloads' AND readable),
     unnest(json_extract(doc, '$.resultSets[*]')) WITH ORDINALITY AS listed (result_set, place)
