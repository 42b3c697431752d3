-- uses: ingest_matchups, played_games, team_lines
WITH sides AS (
  SELECT game_date, game_id, year(game_date - INTERVAL 9 MONTH) AS season_start_year,
         unnest([home_team_id, visitor_team_id]) AS team_id,
         unnest([visitor_team_id, home_team_id]) AS opponent
  FROM ingest_matchups
), appearances AS (
  SELECT player_id, season_start_year, played_games.game_date AS played_on, game_id,
         min(team_id) AS team_id
  FROM played_games JOIN team_lines USING (game_id, team) GROUP BY ALL
), latest_teams AS (
  SELECT DISTINCT ON (player_id, game_date) player_id, game_date, team_id
  FROM (SELECT DISTINCT game_date, season_start_year FROM sides)
  JOIN appearances USING (season_start_year)
  WHERE played_on < game_date
  ORDER BY played_on DESC, game_id DESC
)
SELECT DISTINCT ON (player_id, game_date) player_id, game_date, game_id, team_id, opponent
FROM sides JOIN latest_teams USING (game_date, team_id)
ORDER BY game_id
