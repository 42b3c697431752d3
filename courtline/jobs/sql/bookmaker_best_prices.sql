-- uses: json_fetches, offers
WITH newest AS (
  SELECT payload_id AS event_id, max(fetched_at) AS quote_ts
  FROM json_fetches WHERE feed = 'odds' AND readable GROUP BY payload_id
), priced AS (
  SELECT *, replace(trim(lower(strip_accents(player)), E' \t\r\n'), '.', '') AS alias_name
  FROM offers JOIN newest USING (event_id, quote_ts) WHERE bookmaker IS NOT NULL AND price != 0
)
SELECT event_id, market, coalesce(canonical_name, alias_name) AS player_key, line,
       count(DISTINCT bookmaker)::INT AS bookmakers,
       max(price) FILTER (side = 'Over') AS best_over_price,
       first(bookmaker ORDER BY price DESC, bookmaker) FILTER (side = 'Over') AS best_over_book,
       max(price) FILTER (side = 'Under') AS best_under_price,
       first(bookmaker ORDER BY price DESC, bookmaker) FILTER (side = 'Under') AS best_under_book
FROM priced LEFT JOIN (FROM name_aliases WHERE kind = 'player') USING (alias_name)
WHERE player_key != '' GROUP BY ALL
