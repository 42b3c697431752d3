-- uses: json_fetches
WITH listed AS (
  SELECT game_date, unnest(json_extract(doc, '$[*]')) AS item
  FROM json_fetches WHERE feed = 'events' AND readable
), timed AS (
  SELECT game_date, item ->> 'id' AS event_id,
         try_strptime(item ->> 'commence_time', '%Y-%m-%dT%H:%M:%SZ') AS starts
  FROM listed
)
SELECT game_date, event_id, min(starts) AS commence_ts
FROM timed WHERE event_id IS NOT NULL AND (starts - INTERVAL 7 HOUR)::DATE = game_date
GROUP BY ALL
