-- Every Over or Under outcome of the readable odds documents that names a market, player and line.
-- uses: json_fetches
WITH books AS (
  SELECT payload_id, fetched_at, unnest(items) AS book, generate_subscripts(items, 1) AS b
  FROM (SELECT *, json_extract(doc, '$.bookmakers[*]') AS items
        FROM json_fetches WHERE feed = 'odds' AND readable)
), markets AS (
  SELECT payload_id, fetched_at, book ->> 'key' AS bookmaker, b,
         unnest(items) AS offered, generate_subscripts(items, 1) AS m
  FROM (SELECT *, json_extract(book, '$.markets[*]') AS items FROM books)
), outcomes AS (
  SELECT payload_id, fetched_at, bookmaker, b, m, offered ->> 'key' AS market_key,
         unnest(items) AS outcome, generate_subscripts(items, 1) AS o
  FROM (SELECT *, json_extract(offered, '$.outcomes[*]') AS items FROM markets)
)
SELECT payload_id AS event_id, fetched_at AS quote_ts, bookmaker,
       regexp_replace(market_key, '^player_', '') AS market,
       outcome ->> 'description' AS player, try_cast(outcome ->> 'point' AS DOUBLE) AS line,
       outcome ->> 'name' AS side, try_cast(outcome ->> 'price' AS INT) AS price, b, m, o
FROM outcomes
WHERE side IN ('Over', 'Under') AND market IS NOT NULL AND player IS NOT NULL AND line IS NOT NULL
