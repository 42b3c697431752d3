-- uses: ingest_schedule, team_lines, ingest_team_games
WITH past_days AS (
  SELECT DISTINCT team, game_date,
         CASE WHEN (team, game_date) IN (SELECT (team, game_date) FROM team_lines) THEN 'stored'
              WHEN (team, game_date) IN (SELECT (team, game_date) FROM ingest_team_games)
              THEN 'landed' ELSE 'missing' END AS state
  FROM ingest_schedule WHERE game_played = 1
)
SELECT team, year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year,
       count(*) AS scheduled_days, count(*) FILTER (state = 'stored') AS stored_days,
       count(*) FILTER (state = 'landed') AS landed_days,
       count(*) FILTER (state = 'missing') AS missing_days,
       min(game_date) FILTER (state = 'missing') AS first_missing
FROM past_days GROUP BY ALL
