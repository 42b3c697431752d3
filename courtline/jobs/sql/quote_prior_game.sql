-- uses: played_games, typed_quotes
WITH games AS (
  SELECT DISTINCT ON (player_key, game_date) * FROM played_games ORDER BY player_id, game_id DESC
)
SELECT quotes.player, market, quote_ts, player_id, game_id AS prior_game_id,
       games.game_date AS prior_game_date,
       CASE market WHEN 'points' THEN pts WHEN 'rebounds' THEN reb WHEN 'assists' THEN ast
                   WHEN 'threes_made' THEN fgthree_m END AS prior_actual
FROM typed_quotes AS quotes
ASOF LEFT JOIN games ON quotes.player_key = games.player_key AND quotes.game_date > games.game_date
WHERE quotes.player_key IS NOT NULL
