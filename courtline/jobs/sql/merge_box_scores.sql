-- uses: player_lines, ingest_box_scores
SELECT DISTINCT ON (game_id, player_id) * EXCLUDE (landed),
       CASE WHEN NOT landed THEN 'kept'
            WHEN count(*) OVER (PARTITION BY game_id, player_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT *, false AS landed FROM player_lines UNION ALL SELECT *, true FROM ingest_box_scores)
ORDER BY loaded_at DESC, landed
