-- uses: team_lines, ingest_team_games
WITH games AS (
  SELECT struct_pack(game_id, team_id, team, team_name, game_date, matchup, wl,
                     season_start_year := year(game_date - INTERVAL 9 MONTH)::INT) AS game,
         coalesce(COLUMNS(* EXCLUDE (game_id, team_id, team, team_name, game_date, matchup, wl,
                                     loaded_at)), 0) AS '\0'
  FROM (FROM team_lines
        UNION ALL FROM ingest_team_games ANTI JOIN team_games USING (game_id, team_id))
), means AS (
  SELECT unnest(game), * EXCLUDE (game),
         [if(count(*) OVER recent = 3, avg(COLUMNS(* EXCLUDE (game))) OVER recent, NULL),
          avg(COLUMNS(* EXCLUDE (game))) OVER so_far] AS '\0_form'
  FROM games
  WINDOW recent AS (PARTITION BY game.team_id ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         so_far AS (PARTITION BY game.team_id, game.season_start_year
                    ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * NOT LIKE '%_form',
       [coalesce(COLUMNS('.*_form')[1], 0), coalesce(COLUMNS('.*_form')[2], 0),
        coalesce(round(COLUMNS('.*_form')[2] - COLUMNS('.*_form')[1], 9) + 0, 0)] AS '\0'
FROM means ANTI JOIN team_games USING (game_id, team_id)
