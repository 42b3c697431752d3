-- uses: picks_board, recent_form, spellings, ingest_schedule
WITH cards AS (
  SELECT DISTINCT ON (player_key) player_key, team, team_name, picks_board.game_date
  FROM picks_board LEFT JOIN (FROM recent_form WHERE game_rank = 1) USING (player_key)
  ORDER BY player_id
)
SELECT player_key, team, team_name,
       (SELECT replace(replace(coalesce(min(images), ''), 'h=80', 'h=254'), 'w=110', 'w=350')
        FROM player_images JOIN spellings ON players = raw_name
        WHERE spellings.player_key = cards.player_key) AS image,
       (SELECT coalesce(min(images), '') FROM team_logos WHERE teams = cards.team) AS logo,
       (SELECT first(team || if(home = 1, ' vs ', ' @ ') || opponent ORDER BY opponent, home)
        FROM ingest_schedule AS games
        WHERE games.team = cards.team AND games.game_date = cards.game_date) AS next_game
FROM cards
