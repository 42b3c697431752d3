-- uses: closing_offers, day_results
WITH backed AS (
  SELECT *, round(3 * recent_mean) > 3 * line AS on_over, on_over = (actual > line) AS won,
         if(on_over, over_price, under_price) AS price
  FROM closing_offers JOIN day_results USING (market, player_key, game_date)
  WHERE recent_mean IS NOT NULL
)
SELECT market, season_start_year, count(*) AS bets, count(*) FILTER (won) AS wins,
       count(*) FILTER (actual = line) AS pushes,
       sum(if(won, if(price > 0, 100 * price, round_even(-1000000 / price, 0)), -10000))::BIGINT
         AS profit_cents,
       wins / bets AS accuracy, profit_cents / (100 * bets) AS roi
FROM backed GROUP BY market, season_start_year
