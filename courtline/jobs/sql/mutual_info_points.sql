-- uses: regression_training_table
WITH inputs AS (
  SELECT replace(packed, 'form', unnest(['three_gm_avg', 'season', 'momentum'])) AS feature,
         unnest(form) AS x, pts AS y
  FROM (UNPIVOT regression_training_table ON COLUMNS('_form') INTO NAME packed VALUE form)
  WHERE split = 'train'
), binned AS (
  SELECT feature,
         least(9, coalesce(floor(0.000001 + 10 * (COLUMNS('^[xy]$') - min(COLUMNS('^[xy]$')) OVER w)
           / nullif(max(COLUMNS('^[xy]$')) OVER w - min(COLUMNS('^[xy]$')) OVER w, 0)), 0)) AS '\0'
  FROM inputs WINDOW w AS (PARTITION BY feature)
), shares AS (
  SELECT feature, sum(count(*)) OVER (PARTITION BY feature) AS total, count(*) / total AS p,
         sum(count(*)) OVER (PARTITION BY feature, x) / total AS px,
         sum(count(*)) OVER (PARTITION BY feature, y) / total AS py
  FROM binned GROUP BY feature, x, y
)
SELECT feature, sum(p * ln(p / (px * py))) AS mutual_info, mutual_info > 0.10 AS selected
FROM shares GROUP BY feature
