-- uses: played_games, typed_quotes
SELECT player_id,
       (row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC))::INT
         AS game_rank,
       player_key, game_id, game_date, team, mins, pts, reb, ast, fgthree_m
FROM played_games SEMI JOIN typed_quotes USING (player_key)
QUALIFY game_rank <= 5
