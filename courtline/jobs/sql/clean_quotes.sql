-- uses: typed_quotes
SELECT * RENAME (game_date AS quote_day),
       line IS NOT NULL AND over_price != 0 AND under_price != 0 AS valid
FROM typed_quotes WHERE player_key IS NOT NULL
