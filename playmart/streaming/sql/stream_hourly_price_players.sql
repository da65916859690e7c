-- uses: readings
WITH priced_hours AS (
    SELECT game_id, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
           count(DISTINCT update_id) AS update_count, min(price) AS min_price
    FROM game_updates WHERE NOT delisted AND price IS NOT NULL GROUP BY ALL
), polled_hours AS (
    SELECT game_id, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS hour_start,
           count(*) AS reading_count, max(player_count) AS peak_players
    FROM readings GROUP BY ALL
)
SELECT * FROM priced_hours JOIN polled_hours USING (game_id, hour_start)
