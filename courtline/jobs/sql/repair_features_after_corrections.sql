-- uses: player_lines, merge_box_scores
WITH repairs AS (
  SELECT player_id, min(least(merged.game_date, player_lines.game_date)) AS repair_from
  FROM merge_box_scores AS merged LEFT JOIN player_lines USING (game_id, player_id)
  WHERE action != 'kept' GROUP BY player_id
), complete AS (
  SELECT * EXCLUDE (loaded_at, action) REPLACE (replace(mins, '.000000', '') AS mins),
         year(game_date - INTERVAL 9 MONTH)::INT AS started
  FROM merge_box_scores WHERE COLUMNS(*) IS NOT NULL
), games AS (
  SELECT struct_pack(game_id, player_id, player := replace(strip_accents(player), '.', ''), team,
                     game_date, season := started || '-' || (started + 1),
                     season_start_year := started) AS game,
         split_part(mins, ':', 1)::DOUBLE + split_part(mins, ':', 2)::DOUBLE / 60 AS mins,
         * EXCLUDE (game_id, player_id, player, team, game_date, started, mins)
  FROM complete WHERE regexp_full_match(complete.mins, '\d+:\d+')
), means AS (
  SELECT unnest(game), * EXCLUDE (game),
         [if(count(*) OVER recent = 3, avg(COLUMNS(* EXCLUDE (game))) OVER recent, NULL),
          avg(COLUMNS(* EXCLUDE (game))) OVER so_far] AS '\0_form'
  FROM games
  WINDOW recent AS (PARTITION BY game.player_id ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         so_far AS (PARTITION BY game.player_id, game.season ORDER BY game.game_date, game.game_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), features AS (
  SELECT * NOT LIKE '%_form',
         [coalesce(COLUMNS('.*_form')[1], 0), coalesce(COLUMNS('.*_form')[2], 0),
          coalesce(round(COLUMNS('.*_form')[2] - COLUMNS('.*_form')[1], 9) + 0, 0)] AS '\0'
  FROM means
)
FROM features JOIN repairs USING (player_id) WHERE game_date >= repair_from
