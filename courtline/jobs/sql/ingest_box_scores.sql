-- uses: json_fetches
WITH newest AS (
  SELECT DISTINCT ON (payload_id) * FROM json_fetches WHERE feed = 'box' AND readable
  ORDER BY fetched_at DESC
), sides AS (
  SELECT payload_id, game_date, fetched_at, unnest([1, 2]) AS side,
         unnest(json_extract(doc -> 'boxScoreTraditional', ['$.homeTeam', '$.awayTeam'])) AS squad
  FROM newest
), entries AS (
  SELECT payload_id, game_date, fetched_at, side, squad ->> 'teamTricode' AS team,
         unnest(items) AS entry, generate_subscripts(items, 1) AS place
  FROM (SELECT *, json_extract(squad, '$.players[*]') AS items FROM sides)
)
SELECT DISTINCT ON (game_id, player_id) payload_id AS game_id,
       try_cast(entry ->> 'personId' AS BIGINT) AS player_id,
       (entry ->> 'firstName') || ' ' || (entry ->> 'familyName') AS player, team, game_date,
       replace(s ->> 'minutes', '.000000', '') AS mins,
       try_cast(s ->> 'fieldGoalsMade' AS BIGINT) AS fgm,
       try_cast(s ->> 'fieldGoalsAttempted' AS BIGINT) AS fga,
       try_cast(s ->> 'fieldGoalsPercentage' AS DOUBLE) AS fg_pct,
       try_cast(s ->> 'threePointersMade' AS BIGINT) AS fgthree_m,
       try_cast(s ->> 'threePointersAttempted' AS BIGINT) AS fgthree_a,
       try_cast(s ->> 'threePointersPercentage' AS DOUBLE) AS fgthree__pct,
       try_cast(s ->> 'freeThrowsMade' AS BIGINT) AS ftm,
       try_cast(s ->> 'freeThrowsAttempted' AS BIGINT) AS fta,
       try_cast(s ->> 'freeThrowsPercentage' AS DOUBLE) AS ft_pct,
       try_cast(s ->> 'reboundsOffensive' AS BIGINT) AS oreb,
       try_cast(s ->> 'reboundsDefensive' AS BIGINT) AS dreb,
       try_cast(s ->> 'reboundsTotal' AS BIGINT) AS reb,
       try_cast(s ->> 'assists' AS BIGINT) AS ast,
       try_cast(s ->> 'steals' AS BIGINT) AS stl,
       try_cast(s ->> 'blocks' AS BIGINT) AS blk,
       try_cast(s ->> 'turnovers' AS BIGINT) AS turnovers,
       try_cast(s ->> 'foulsPersonal' AS BIGINT) AS pf,
       try_cast(s ->> 'points' AS BIGINT) AS pts,
       try_cast(s ->> 'plusMinusPoints' AS DOUBLE) AS plus_minus,
       fetched_at
FROM (SELECT *, entry -> 'statistics' AS s FROM entries)
WHERE player_id IS NOT NULL
ORDER BY side, place
