-- The last bet of each market, name and day.
-- uses: logged_picks
SELECT DISTINCT ON (market, player_key, game_date) *
FROM logged_picks WHERE recommendation IN ('Over', 'Under')
ORDER BY quote_ts DESC, player DESC
