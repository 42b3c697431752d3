WITH all_rows AS (
  SELECT 'player_games' AS table_name, to_json((game_id, player_id)) AS row_key,
         to_json(t) AS whole_row, game_date AS row_date
  FROM player_games AS t
  UNION ALL
  SELECT 'team_games', to_json((game_id, team_id)), to_json(t), game_date FROM team_games AS t
  UNION ALL
  SELECT 'prop_quotes', to_json((player, market, quote_ts)), to_json(t), quote_ts::DATE
  FROM prop_quotes AS t
  UNION ALL
  SELECT 'pick_log', to_json((player, market, quote_ts)), to_json(t), quote_ts::DATE
  FROM pick_log AS t
)
SELECT table_name, count(row_key) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT row_key) AS distinct_keys,
       count(DISTINCT row_key) FILTER (repeats > 1) AS repeated_keys,
       count(row_key) - count(row_date) AS null_dates, max(row_date) AS latest_date
FROM (SELECT unnest(['player_games', 'team_games', 'prop_quotes', 'pick_log']) AS table_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS repeats FROM all_rows)
  USING (table_name)
GROUP BY table_name
