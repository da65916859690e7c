-- uses: readings
SELECT game_id, to_timestamp((floor(epoch(observed_at) / 21600) - steps_back) * 21600) AS window_start,
       max(player_count) AS peak_players, min(player_count) AS min_players, max(observed_at) AS last_observed_at
FROM (SELECT *, unnest(range(4)) AS steps_back FROM readings)
GROUP BY ALL
