-- uses: roi_report
SELECT *, round_even(10000 * total_profit / total_risk, 0) / 100 + 0 AS roi_percent
FROM (
  SELECT market, count(*) AS days, min(game_date) AS first_date, max(game_date) AS last_date,
         sum(COLUMNS('bets_placed|total_.*'))::BIGINT AS '\0'
  FROM roi_report GROUP BY market
)
