SELECT (observed_at AT TIME ZONE 'UTC')::DATE AS stat_date,
       CASE WHEN coalesce(player_count, -1) < 0 THEN 'failed_poll' WHEN source_pos IS NULL THEN 'unknown_game'
            ELSE 'landed' END AS outcome,
       count(*) AS reading_count, count(*) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM player_counts) LEFT JOIN raw_games USING (game_id)
GROUP BY ALL
