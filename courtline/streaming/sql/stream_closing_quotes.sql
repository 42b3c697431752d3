-- uses: closing_lines
SELECT market, player_key, game_date AS quote_day, quote_ts, line, over_price, under_price
FROM closing_lines
