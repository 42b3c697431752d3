-- uses: played_games, ingest_matchups, ingest_team_games, stream_box_score_ingest
WITH known_and_new AS (
  SELECT * EXCLUDE (season_start_year, player_key) FROM played_games
  UNION ALL
  SELECT * EXCLUDE (fetched_at) FROM stream_box_score_ingest AS landed
  WHERE game_date IN (SELECT game_date FROM ingest_matchups)
    AND EXISTS (FROM ingest_team_games WHERE game_id = landed.game_id
                                         AND game_date = landed.game_date)
    AND NOT EXISTS (FROM player_games WHERE game_id = landed.game_id
                                        AND player_id = landed.player_id)
), games AS (
  SELECT struct_pack(game_id, player_id, player, team, game_date,
                     season := started || '-' || (started + 1),
                     season_start_year := started) AS game,
         * EXCLUDE (game_id, player_id, player, team, game_date, started)
  FROM (SELECT *, year(game_date - INTERVAL 9 MONTH)::INT AS started FROM known_and_new)
), means AS (
  SELECT unnest(game), * EXCLUDE (game),
         [if(count(*) OVER recent = 3, avg(COLUMNS(* EXCLUDE (game))) OVER recent, NULL),
          avg(COLUMNS(* EXCLUDE (game))) OVER so_far] AS '\0_form'
  FROM games
  WINDOW recent AS (PARTITION BY game.player_id ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         so_far AS (PARTITION BY game.player_id, game.season ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * NOT LIKE '%_form',
       [coalesce(COLUMNS('.*_form')[1], 0), coalesce(COLUMNS('.*_form')[2], 0),
        coalesce(round(COLUMNS('.*_form')[2] - COLUMNS('.*_form')[1], 9) + 0, 0)] AS '\0'
FROM means ANTI JOIN player_games USING (game_id, player_id)
