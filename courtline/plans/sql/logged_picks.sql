-- The distinct picks that have a line and a name key, with their day.
-- uses: spellings
SELECT DISTINCT pick_log.* REPLACE (if(isfinite(proba), proba, NULL) AS proba),
       player_key, display_name, quote_ts::DATE AS game_date
FROM pick_log JOIN spellings ON player = raw_name
WHERE isfinite(line) AND player_key IS NOT NULL
