-- uses: json_fetches
WITH fetches AS (
  SELECT source_table, payload_id, 0 AS season, fetched_at, body, doc IS NULL AS broken, readable
  FROM json_fetches
  UNION
  SELECT 'schedule_pages', *, false,
         coalesce(body LIKE '%<tbody class="Table__TBODY">%</tbody>%', false)
  FROM schedule_pages
)
SELECT source_table, payload_id, fetched_at,
       CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
            WHEN broken THEN 'malformed' ELSE 'wrong_shape' END AS reason,
       coalesce(length(body), 0) AS body_chars,
       bool_or(readable) OVER (PARTITION BY source_table, payload_id, season) AS recovered
FROM fetches QUALIFY NOT readable
