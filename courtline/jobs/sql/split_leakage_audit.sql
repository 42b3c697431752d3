-- uses: labelled_odds_table
WITH train AS (FROM labelled_odds_table WHERE split = 'train'),
     test AS (FROM labelled_odds_table WHERE split = 'test'),
findings AS (
  SELECT (SELECT count(*) FROM train) AS train_rows,
         (SELECT count(*) FROM test) AS test_rows,
         (SELECT max(game_date) FROM train) AS last_train_date,
         (SELECT min(game_date) FROM test) AS first_test_date,
         (SELECT count(*) FROM test SEMI JOIN train USING (game_date)) AS overlap_rows,
         (SELECT count(*) FROM (SELECT game_id, player_id FROM train
                                INTERSECT SELECT game_id, player_id FROM test)) AS shared_rows,
         (SELECT avg(outcome) FROM train) AS train_over_rate,
         (SELECT avg(outcome) FROM test) AS test_over_rate
)
SELECT * NOT LIKE '%_rate', overlap_rows + shared_rows > 0 AS leakage,
       train_over_rate, test_over_rate, abs(train_over_rate - test_over_rate) AS drift,
       round(drift, 12) > 0.1 AS large_drift
FROM findings
