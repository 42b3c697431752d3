-- uses: standing_bets
SELECT market, player_key, game_date, display_name, line, over_price, under_price, recommendation,
       proba, quote_ts
FROM standing_bets WHERE game_date = (SELECT max(quote_ts)::DATE FROM pick_log)
