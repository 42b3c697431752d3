-- uses: offers
SELECT event_id, quote_ts, bookmaker, market, player, line,
       first(price ORDER BY b, m, o) FILTER (side = 'Over') AS over_price,
       first(price ORDER BY b, m, o) FILTER (side = 'Under') AS under_price
FROM offers WHERE bookmaker IS NOT NULL GROUP BY ALL
