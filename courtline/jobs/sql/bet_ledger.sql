-- uses: standing_bets, day_results
WITH bets AS (
  SELECT market, player_key, game_date, recommendation,
         if(recommendation = 'Over', over_price, under_price) AS price,
         (recommendation = 'Over') = (actual >= line) AS won, actual = line AS is_push
  FROM standing_bets JOIN day_results USING (market, player_key, game_date)
)
SELECT *,
       if(won, if(price > 0, 100 * price, round_even(-1000000 / price, 0)), -10000)::BIGINT
         AS flat_profit_cents,
       if(price < 0, if(won, 100, price), if(won, price, -100))::BIGINT AS to_win_profit,
       if(price < 0, 100, price)::BIGINT AS tracker_risk,
       (sum(flat_profit_cents) OVER (PARTITION BY market ORDER BY game_date, player_key))::BIGINT
         AS running_flat_cents
FROM bets WHERE price != 0
