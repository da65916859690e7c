-- uses: game_genres, scored_answers
SELECT genre_name, count(*) AS scored_count, count(*) FILTER (usable) AS usable_count,
       avg(avg_ach_pct) AS avg_with_failures, avg(avg_ach_pct) FILTER (usable) AS avg_usable
FROM game_genres JOIN scored_answers USING (game_id)
WHERE recency = 1 AND status IS DISTINCT FROM 429
GROUP BY genre_name
