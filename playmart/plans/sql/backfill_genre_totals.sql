-- uses: game_states
WITH days AS (
    SELECT DISTINCT (changed_at AT TIME ZONE 'UTC')::DATE AS snapshot_date FROM game_updates
), snapshots AS (
    SELECT * FROM days, game_states WHERE changed_at IS NULL OR (changed_at AT TIME ZONE 'UTC')::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, game_id ORDER BY changed_at DESC NULLS LAST,
        update_id DESC) = 1
)
SELECT snapshot_date, genre_name, count(*) AS game_count, avg(price) AS avg_price,
       sum(peak_ccu)::BIGINT AS total_peak_ccu
FROM (SELECT *, unnest(genres) AS genre_name FROM snapshots WHERE NOT delisted)
GROUP BY ALL
