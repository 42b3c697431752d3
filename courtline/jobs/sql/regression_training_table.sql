-- uses: player_features_backfill, team_features_backfill
WITH teams AS (
  SELECT game_id, team, team_id AS opponent_id,
         COLUMNS('^(pts|fga|fg_pct|fgthree_a|fta|reb|plus_minus)_form$') AS '\0_opponent'
  FROM team_features_backfill
), opposed AS (
  SELECT DISTINCT ON (players.game_id, player_id) players.*, teams.* EXCLUDE (game_id, team)
  FROM (FROM player_features_backfill SEMI JOIN teams USING (game_id, team)) AS players
  JOIN teams ON teams.game_id = players.game_id AND teams.team != players.team
  ORDER BY opponent_id
), warmed_up AS (
  FROM opposed
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) > 3
)
SELECT game_id, player_id, game_date, opponent_id, pts,
       mins_form, fgm_form, fga_form, fg_pct_form, fgthree_m_form, fgthree_a_form,
       fgthree__pct_form, ftm_form, fta_form, ft_pct_form, reb_form, ast_form, turnovers_form,
       pf_form, pts_form, plus_minus_form,
       pts_form_opponent, fga_form_opponent, fg_pct_form_opponent, fgthree_a_form_opponent,
       fta_form_opponent, reb_form_opponent, plus_minus_form_opponent,
       (max(game_date) OVER () - game_date)::INT AS days_ago,
       1 / (1 + ln(1 + days_ago)) AS time_decay_weight,
       if(row_number() OVER (ORDER BY game_date, game_id, player_id) <= 4 * count(*) OVER () // 5,
          'train', 'test') AS split
FROM warmed_up
