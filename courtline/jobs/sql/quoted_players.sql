-- uses: typed_quotes
SELECT game_date AS quote_day, player_key,
       string_agg(DISTINCT market, ',' ORDER BY market) AS markets, count(*) AS quotes
FROM typed_quotes WHERE player_key IS NOT NULL GROUP BY ALL
