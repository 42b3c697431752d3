-- uses: typed_quotes, day_results
SELECT player, market, quote_ts, line, recent_mean, season_mean,
       (recent_mean + season_mean) / 2 AS blend, round(blend - line, 9) + 0 AS edge,
       if(edge > 0, 'Over', 'Under') AS side
FROM typed_quotes JOIN day_results USING (market, player_key, game_date)
WHERE edge IS NOT NULL
