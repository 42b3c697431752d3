-- uses: standing_bets, stream_box_score_ingest, market_stats
WITH results AS (
  SELECT DISTINCT ON (player_key, game_date) coalesce(canonical_name, alias_name) AS player_key,
         game_date, pts, reb, ast, fgthree_m
  FROM (SELECT *, trim(lower(player), E' \t\r\n') AS alias_name FROM stream_box_score_ingest)
  LEFT JOIN (FROM name_aliases WHERE kind = 'player') USING (alias_name)
  ORDER BY player_id, game_id
)
SELECT market, player_key, game_date, line, amount::DOUBLE AS actual,
       if(line > actual, 'Under', 'Over') AS result, recommendation, proba,
       result = recommendation AS won
FROM standing_bets JOIN market_stats USING (market)
JOIN (UNPIVOT results ON pts, reb, ast, fgthree_m INTO NAME stat VALUE amount)
  USING (player_key, game_date, stat)
