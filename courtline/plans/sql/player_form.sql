-- Per played game, the form of every stat at two moments: 'form_before' and 'form_after' it.
-- uses: played_games
WITH games AS (
  SELECT struct_pack(game_id, player_id, game_date, season_start_year) AS game,
         * EXCLUDE (game_id, player_id, player, team, game_date, season_start_year, player_key)
  FROM played_games
), means AS (
  SELECT game.game_id, game.player_id, 'form_before' AS moment,
         [if(count(*) OVER recent = 3, avg(COLUMNS(* EXCLUDE (game))) OVER recent, NULL),
          avg(COLUMNS(* EXCLUDE (game))) OVER so_far] AS '\0_form'
  FROM games
  WINDOW recent AS (PARTITION BY game.player_id ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         so_far AS (PARTITION BY game.player_id, game.season_start_year
                    ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  UNION ALL
  SELECT game.game_id, game.player_id, 'form_after',
         [if(count(*) OVER recent = 3, avg(COLUMNS(* EXCLUDE (game))) OVER recent, NULL),
          avg(COLUMNS(* EXCLUDE (game))) OVER so_far]
  FROM games
  WINDOW recent AS (PARTITION BY game.player_id ORDER BY game.game_date, game.game_id
                    ROWS 2 PRECEDING),
         so_far AS (PARTITION BY game.player_id, game.season_start_year
                    ORDER BY game.game_date, game.game_id)
)
SELECT game_id, player_id, moment,
       [coalesce(COLUMNS('.*_form')[1], 0), coalesce(COLUMNS('.*_form')[2], 0),
        coalesce(round(COLUMNS('.*_form')[2] - COLUMNS('.*_form')[1], 9) + 0, 0)] AS '\0'
FROM means
