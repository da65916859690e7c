-- uses: readings
SELECT game_id, stat_date, count(*) AS reading_count, min(player_count) AS min_players,
       max(player_count) AS peak_players,
       avg(player_count) AS avg_players, first(observed_at ORDER BY player_count DESC, observed_at) AS peak_at
FROM readings GROUP BY ALL
