-- The distinct quotes with key, day and numbers: null for a junk line, 0 for a junk price.
-- uses: spellings
SELECT player, market, quote_ts, player_key, quote_ts::DATE AS game_date,
       if(regexp_full_match(line, ' *\d+(\.\d+)? *'), try_cast(line AS DOUBLE), NULL) AS line,
       if(regexp_full_match(COLUMNS('.*_price'), ' *[-+−]?\d{1,6}(\.0)? *'),
          try_cast(replace(COLUMNS('.*_price'), '−', '-') AS INT), 0) AS '\0'
FROM (SELECT DISTINCT * FROM prop_quotes) LEFT JOIN spellings ON player = raw_name
