-- The labelled table with one row per input.
-- uses: labelled_odds_table
SELECT player_key, game_date, split, outcome, feature, amount
FROM (UNPIVOT labelled_odds_table ON line, over_price, under_price, edge
      INTO NAME feature VALUE amount)
UNION ALL
SELECT player_key, game_date, split, outcome,
       replace(packed, 'form', unnest(['three_gm_avg', 'season', 'momentum'])), unnest(form)
FROM (UNPIVOT labelled_odds_table ON COLUMNS('_form$') INTO NAME packed VALUE form)
