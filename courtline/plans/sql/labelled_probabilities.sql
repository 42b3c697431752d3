-- Each day's last logged probability, with whether the result exceeded the line.
-- uses: logged_picks, day_results
SELECT market, proba, (actual > line)::INT AS outcome
FROM (
  SELECT DISTINCT ON (market, player_key, game_date) *
  FROM logged_picks WHERE proba BETWEEN 0 AND 1 ORDER BY quote_ts DESC, player DESC
)
JOIN day_results USING (market, player_key, game_date)
