-- uses: closing_offers, day_results, played_games, player_form
WITH settled AS (
  FROM closing_offers JOIN day_results USING (market, player_key, game_date) WHERE market = 'points'
), game_days AS (
  SELECT player_id, game_date, max(game_id) AS prior_game_id FROM played_games GROUP BY ALL
), with_prior AS (
  SELECT settled.*, prior_game_id
  FROM settled ASOF JOIN game_days
    ON settled.player_id = game_days.player_id AND settled.game_date > game_days.game_date
), form AS (
  SELECT * RENAME (game_id AS prior_game_id) FROM player_form WHERE moment = 'form_after'
)
SELECT player_key, game_date, game_id, player_id, prior_game_id, quote_ts, line, over_price,
       under_price, round(pts_form[2] - line, 9) + 0 AS edge, COLUMNS('_form$'),
       (actual > line)::INT AS outcome,
       if(row_number() OVER (ORDER BY game_date, player_key) <= 4 * count(*) OVER () // 5,
          'train', 'test') AS split
FROM with_prior JOIN form USING (prior_game_id, player_id)
