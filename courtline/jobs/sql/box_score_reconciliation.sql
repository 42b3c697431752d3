-- uses: played_games, team_lines
WITH sums AS (
  SELECT game_id, team, count(*) AS lines, sum(pts)::BIGINT AS player_pts
  FROM played_games GROUP BY ALL
), totals AS (
  SELECT DISTINCT ON (game_id, team) game_id, team, team_id, pts AS team_pts
  FROM team_lines ORDER BY team_id
)
SELECT game_id, team, coalesce(lines, 0) AS players, player_pts, team_pts,
       CASE WHEN team_id IS NULL THEN 'no_team_row' WHEN lines IS NULL THEN 'no_players'
            WHEN team_pts IS NULL THEN 'no_total' WHEN team_pts != player_pts THEN 'mismatch'
            ELSE 'ok' END AS status
FROM sums FULL JOIN totals USING (game_id, team)
