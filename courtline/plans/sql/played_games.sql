-- The current player lines that have readable minutes and no null, with season and name key.
-- uses: player_lines, spellings
WITH complete AS (
  SELECT * EXCLUDE (loaded_at) REPLACE (replace(mins, '.000000', '') AS mins)
  FROM player_lines WHERE COLUMNS(*) IS NOT NULL
)
SELECT complete.* REPLACE (
         split_part(mins, ':', 1)::DOUBLE + split_part(mins, ':', 2)::DOUBLE / 60 AS mins
       ),
       year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year,
       player_key
FROM complete JOIN spellings ON player = raw_name
WHERE regexp_full_match(mins, '\d+:\d+')
