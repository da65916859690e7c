WITH arrivals AS (
    SELECT 'game_updates' AS feed, update_id, changed_at AS instant, received_at FROM game_updates
    UNION
    SELECT 'player_counts', reading_id, observed_at, received_at FROM player_counts
)
SELECT feed, (instant AT TIME ZONE 'UTC')::DATE AS stat_date, quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(instant)) / 1e6) AS delay FROM arrivals)
GROUP BY ALL
