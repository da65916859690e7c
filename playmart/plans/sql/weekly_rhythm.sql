-- uses: game_genres, readings
WITH slots AS (
    SELECT game_id, isodow(stat_date)::INT AS weekday, hour(observed_at AT TIME ZONE 'UTC')::INT AS hour,
           avg(player_count) / nullif(avg(avg(player_count)) OVER (PARTITION BY game_id), 0) AS level
    FROM readings GROUP BY 1, 2, 3
)
SELECT genre_name, weekday, hour, count(*) AS game_count, avg(level) AS audience_index
FROM slots JOIN game_genres USING (game_id) WHERE level IS NOT NULL GROUP BY ALL
