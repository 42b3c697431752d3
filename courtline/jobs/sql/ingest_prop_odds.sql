-- uses: offers
SELECT event_id, quote_ts, market, player, line, bookmaker,
       first(price ORDER BY m, o) FILTER (side = 'Over') AS over_price,
       first(price ORDER BY m, o) FILTER (side = 'Under') AS under_price
FROM offers WHERE b = 1 GROUP BY ALL
