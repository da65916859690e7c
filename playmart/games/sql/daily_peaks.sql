-- Each game's highest count of each polled day.
-- uses: readings
SELECT game_id, stat_date, max(player_count) AS peak_players FROM readings GROUP BY ALL
