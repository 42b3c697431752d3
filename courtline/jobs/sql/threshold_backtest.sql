-- uses: logged_picks, day_results
WITH last_picks AS (
  SELECT DISTINCT ON (market, player_key, game_date) *
  FROM logged_picks WHERE proba IS NOT NULL AND over_price != 0 AND under_price != 0
  ORDER BY quote_ts DESC, player DESC
), tried AS (
  SELECT *, unnest(range(55, 85, 5))::INT AS over_pct
  FROM last_picks JOIN day_results USING (market, player_key, game_date)
), backed AS (
  SELECT *, proba >= over_pct / 100 AS on_over, on_over = (actual > line) AS won,
         if(on_over, over_price, under_price) AS price
  FROM tried WHERE on_over OR proba <= (100 - over_pct) / 100
)
SELECT market, over_pct, 100 - over_pct AS under_pct, count(*) AS bets,
       count(*) FILTER (won) AS wins, wins / bets AS accuracy,
       sum(if(won, if(price > 0, 100 * price, round_even(-1000000 / price, 0)), -10000))::BIGINT
         AS profit_cents,
       profit_cents / (100 * bets) AS roi,
       0.1 * roi + 0.5 * (profit_cents / 100) / 1000 + 0.4 * ln(1 + bets) AS score
FROM backed GROUP BY market, over_pct HAVING bets >= 25
