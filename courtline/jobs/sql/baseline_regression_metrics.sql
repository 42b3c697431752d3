-- uses: player_means, market_stats, closing_lines, day_results
WITH lines AS (
  SELECT market, game_id, player_id, line
  FROM closing_lines JOIN day_results USING (market, player_key, game_date)
), estimates AS (
  SELECT market, season_start_year, amount, recent_mean AS three_gm_avg, season_mean AS season, line
  FROM player_means JOIN market_stats USING (stat)
  LEFT JOIN lines USING (market, game_id, player_id)
  WHERE season_games >= 3
)
SELECT market, predictor, season_start_year, count(*) AS games,
       avg((estimate - amount) ** 2) AS mse, 1 - mse / nullif(var_pop(amount), 0) AS r2
FROM (UNPIVOT estimates ON three_gm_avg, season, line INTO NAME predictor VALUE estimate)
GROUP BY market, predictor, season_start_year
