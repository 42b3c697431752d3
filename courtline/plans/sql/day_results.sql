-- Per market, name and day: the game that a quote refers to, its result and the means before it.
-- uses: played_games, player_means, market_stats
SELECT market, player_key, game_date, game_id, player_id, season_start_year, amount AS actual,
       season_games, recent_mean, season_mean
FROM (
  SELECT DISTINCT ON (player_key, game_date) player_key, game_id, player_id
  FROM played_games WHERE player_key IS NOT NULL ORDER BY player_id, game_id
)
JOIN player_means USING (game_id, player_id)
JOIN market_stats USING (stat)
