-- Per split and classifier input, its mutual information with the outcome over ten bins.
-- uses: classifier_inputs
WITH binned AS (
  SELECT split, feature, outcome, min(amount) OVER whole AS low, max(amount) OVER whole AS high,
         if(low = high, 0, least(9, floor(10 * (amount - low) / (high - low) + 0.000001))) AS bin
  FROM classifier_inputs WINDOW whole AS (PARTITION BY split, feature)
), shares AS (
  SELECT split, feature, sum(count(*)) OVER (PARTITION BY split, feature) AS total,
         count(*) / total AS p,
         sum(count(*)) OVER (PARTITION BY split, feature, bin) / total AS px,
         sum(count(*)) OVER (PARTITION BY split, feature, outcome) / total AS py
  FROM binned GROUP BY split, feature, bin, outcome
)
SELECT split, feature, sum(p * ln(p / (px * py))) AS mutual_info FROM shares GROUP BY ALL
