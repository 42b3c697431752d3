-- uses: picks_board, played_games, team_lines
WITH sides AS (
  SELECT DISTINCT ON (game_id, team) game_id, team, team_name, matchup
  FROM team_lines ORDER BY team_id
)
SELECT player_id,
       (row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC))::INT
         AS game_rank,
       player_key, game_date, team, team_name, matchup,
       printf('%d:%02d', (60 * mins)::BIGINT // 60, (60 * mins)::BIGINT % 60) AS mins,
       pts, reb, ast, fgm, fga, 100 * fg_pct AS fg_percent,
       fgthree_m, fgthree_a, 100 * fgthree__pct AS fgthree_percent,
       ftm, fta, 100 * ft_pct AS ft_percent, plus_minus
FROM played_games JOIN sides USING (game_id, team)
JOIN (SELECT DISTINCT player_key, game_date AS board_day FROM picks_board) USING (player_key)
WHERE game_date <= board_day AND season_start_year = year(board_day - INTERVAL 9 MONTH)
QUALIFY game_rank <= 3
