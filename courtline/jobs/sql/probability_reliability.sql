-- uses: labelled_probabilities
SELECT market, least(floor(10 * proba), 9)::INT AS bin, count(*) AS picks, avg(proba) AS mean_proba,
       avg(outcome) AS over_rate, avg((proba - outcome) ** 2) AS brier
FROM labelled_probabilities GROUP BY ALL
