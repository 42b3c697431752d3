-- Per played game and stat, the recent and season means before the game and just after it.
-- uses: played_games
WITH stats AS (
  UNPIVOT (SELECT * EXCLUDE (player, team, player_key) FROM played_games)
  ON COLUMNS(* EXCLUDE (game_id, player_id, game_date, season_start_year))
  INTO NAME stat VALUE amount
)
SELECT *,
       count(*) OVER season_before AS season_games,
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
WINDOW career AS (PARTITION BY player_id, stat ORDER BY game_date, game_id),
       season AS (PARTITION BY player_id, stat, season_start_year ORDER BY game_date, game_id),
       three_before AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       three_after AS (career ROWS 2 PRECEDING),
       season_before AS (season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
