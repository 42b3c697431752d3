-- The last quote with a readable line of each market, name and day.
-- uses: typed_quotes
SELECT DISTINCT ON (market, player_key, game_date) *
FROM typed_quotes WHERE player_key IS NOT NULL AND line IS NOT NULL
ORDER BY quote_ts DESC, player DESC
