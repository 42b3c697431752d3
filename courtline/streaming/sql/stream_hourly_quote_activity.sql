-- uses: typed_quotes
SELECT market, date_trunc('hour', quote_ts) AS hour_start, count(*) AS quotes,
       count(DISTINCT player_key) AS players, count(*) FILTER (line IS NULL) AS bad_lines,
       count(*) FILTER (over_price = 0 OR under_price = 0) AS bad_prices
FROM typed_quotes GROUP BY ALL
