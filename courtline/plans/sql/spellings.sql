-- Every spelling of a player's name in the stored tables, with its plain form and its key.
WITH names AS (
  SELECT player AS raw_name, 1 AS source FROM player_games
  UNION SELECT player, 2 FROM prop_quotes
  UNION SELECT player, 3 FROM pick_log
  UNION SELECT players, 4 FROM player_images
), reduced AS (
  SELECT raw_name, count(*)::INT AS sources,
         replace(trim(lower(strip_accents(raw_name)), E' \t\r\n'), '.', '') AS alias_name
  FROM names WHERE raw_name IS NOT NULL GROUP BY raw_name
)
SELECT raw_name,
       replace(strip_accents(raw_name), '.', '') AS plain_name,
       nullif(coalesce(canonical_name, alias_name), '') AS player_key,
       canonical_name IS NOT NULL AS aliased,
       array_to_string([
         if(word IN ('ii', 'iii', 'iv'), upper(word), upper(word[1]) || word[2:])
         FOR word IN regexp_extract_all(player_key, '\S+')
       ], ' ') AS display_name,
       sources
FROM reduced LEFT JOIN (FROM name_aliases WHERE kind = 'player') USING (alias_name)
