-- uses: game_genres
SELECT publisher_name, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres
FROM game_genres GROUP BY publisher_name
