-- uses: readings
SELECT game_id, lag(observed_at) OVER (PARTITION BY game_id ORDER BY observed_at) AS gap_start, observed_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM readings QUALIFY gap_hours > 24
