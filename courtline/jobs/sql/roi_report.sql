-- uses: settle_season, logged_picks
WITH prices AS (
  SELECT DISTINCT ON (market, player_key, game_date)
         market, player_key, game_date, over_price, under_price
  FROM logged_picks ORDER BY proba DESC NULLS LAST, quote_ts DESC, player DESC
), bets AS (
  SELECT market, game_date, result = recommendation AS won,
         if(recommendation = 'Over', over_price, under_price) AS price
  FROM settle_season JOIN prices USING (market, player_key, game_date)
)
SELECT market, game_date, count(*) AS bets_placed,
       sum(if(price < 0, if(won, 100, price), if(won, price, -100)))::BIGINT AS total_profit,
       sum(if(price < 0, 100, price))::BIGINT AS total_risk,
       round_even(10000 * total_profit / total_risk, 0) / 100 + 0 AS roi_percent
FROM bets WHERE price != 0 GROUP BY market, game_date
