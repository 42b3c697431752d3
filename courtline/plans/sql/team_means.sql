-- Per team line and stat, nulls as 0, the form before the game and just after it.
-- uses: team_lines
WITH stats AS (
  UNPIVOT (
    SELECT game_id, team_id, game_date,
           year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year,
           coalesce(COLUMNS(* EXCLUDE (game_id, team_id, team, team_name, game_date, matchup, wl,
                                       loaded_at)), 0) AS '\0'
    FROM team_lines
  )
  ON COLUMNS(* EXCLUDE (game_id, team_id, game_date, season_start_year))
  INTO NAME stat VALUE amount
)
SELECT *,
       if(count(*) OVER three_before = 3, avg(amount) OVER three_before, NULL) AS recent_mean,
       avg(amount) OVER season_before AS season_mean,
       if(count(*) OVER three_after = 3, avg(amount) OVER three_after, NULL) AS recent_after,
       avg(amount) OVER season AS season_after,
       [coalesce(x + 0, 0)
        FOR x IN [recent_mean, season_mean, round(season_mean - recent_mean, 9)]]
         AS form_before,
       [coalesce(x + 0, 0)
        FOR x IN [recent_after, season_after, round(season_after - recent_after, 9)]]
         AS form_after
FROM stats
WINDOW history AS (PARTITION BY team_id, stat ORDER BY game_date, game_id),
       season AS (PARTITION BY team_id, stat, season_start_year ORDER BY game_date, game_id),
       three_before AS (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       three_after AS (history ROWS 2 PRECEDING),
       season_before AS (season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
