-- uses: player_lines, team_lines
WITH cells AS (
  SELECT 'player_games' AS table_name, *
  FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS '\0' FROM player_lines) ON COLUMNS(*))
  UNION ALL
  SELECT 'team_games', *
  FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL AS '\0' FROM team_lines) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS row_count,
       count(*) FILTER (value) AS null_rows, NOT bool_or(value) AS kept
FROM cells GROUP BY ALL
