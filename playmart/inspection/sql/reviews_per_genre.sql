-- uses: game_genres
SELECT genre_name, sum(positive)::BIGINT AS total_positive, sum(negative)::BIGINT AS total_negative
FROM game_genres GROUP BY genre_name
