-- uses: typed_quotes, played_games
FROM (
  SELECT year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year, player_key,
         count(*) AS quotes, min(game_date) AS first_day, max(game_date) AS last_day,
         min(player) AS spelling
  FROM typed_quotes WHERE player_key IS NOT NULL GROUP BY ALL
)
ANTI JOIN played_games USING (season_start_year, player_key)
