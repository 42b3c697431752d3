-- The points quotes that can be scored: those with a line whose name and day are on a slate.
-- uses: typed_quotes, slate_context
SELECT player, quote_ts, min(player_id) AS player_id, line, over_price, under_price
FROM typed_quotes JOIN slate_context USING (player_key, game_date)
WHERE market = 'points' AND line IS NOT NULL
GROUP BY ALL
