-- uses: game_genres
SELECT genre_name, avg(metacritic_score) AS avg_metacritic_score, avg(user_score) AS avg_user_score
FROM game_genres GROUP BY genre_name
