-- uses: typed_quotes
SELECT DISTINCT ON (market, player_key, local_day) market, player_key, local_day, quote_ts, line,
       over_price, under_price, count(*) OVER (PARTITION BY market, player_key, local_day) AS quotes
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', quote_ts))::DATE AS local_day
      FROM typed_quotes WHERE player_key IS NOT NULL AND line IS NOT NULL)
ORDER BY quote_ts DESC, player DESC
