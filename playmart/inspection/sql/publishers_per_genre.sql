-- uses: game_genres
SELECT genre_name, count(DISTINCT publisher_name) AS publisher_count FROM game_genres GROUP BY genre_name
