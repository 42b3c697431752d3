-- uses: ingest_box_scores
SELECT * REPLACE (
         replace(strip_accents(player), '.', '') AS player,
         split_part(mins, ':', 1)::DOUBLE + split_part(mins, ':', 2)::DOUBLE / 60 AS mins
       )
FROM ingest_box_scores WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(mins, '\d+:\d+')
