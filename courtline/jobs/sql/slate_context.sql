-- uses: played_games, player_form, team_means
WITH slates AS (
  SELECT DISTINCT *, year(game_date - INTERVAL 9 MONTH)::INT AS season_start_year FROM slate_rosters
), teams AS (
  PIVOT (
    SELECT DISTINCT ON (wanted.team_id, wanted.game_date, stat)
           wanted.team_id, wanted.game_date, stat, form_after
    FROM (SELECT DISTINCT unnest([team_id, opponent]) AS team_id, game_date, season_start_year
          FROM slates) AS wanted
    JOIN team_means USING (team_id, season_start_year)
    WHERE team_means.game_date < wanted.game_date
    ORDER BY team_means.game_date DESC, game_id DESC
  )
  ON stat IN ('pts', 'fga', 'fg_pct', 'fgthree_a', 'fta', 'reb', 'plus_minus')
  USING first(form_after) AS form_opponent
), players AS (
  SELECT DISTINCT ON (player_id, slates.game_date)
         player_id, slates.game_date, team_id, opponent, player_key, game_id
  FROM slates JOIN played_games USING (player_id, season_start_year)
  WHERE played_games.game_date < slates.game_date
  ORDER BY played_games.game_date DESC, game_id DESC
)
SELECT players.* RENAME (game_id AS last_game_id),
       player_form.* EXCLUDE (game_id, player_id, moment, oreb_form, dreb_form, stl_form, blk_form),
       own.pts_form_opponent AS pts_form_team,
       other.* EXCLUDE (team_id, game_date)
FROM players JOIN player_form USING (game_id, player_id)
LEFT JOIN teams AS own ON own.team_id = players.team_id AND own.game_date = players.game_date
LEFT JOIN teams AS other ON other.team_id = opponent AND other.game_date = players.game_date
WHERE moment = 'form_after'
