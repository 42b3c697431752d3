-- uses: threshold_backtest
SELECT DISTINCT ON (market) *, (count(*) OVER (PARTITION BY market))::INT AS candidates
FROM threshold_backtest ORDER BY score DESC, over_pct
