SELECT game_id, generate_subscripts(genres, 1)::INT AS place, unnest(genres) AS genre_name FROM raw_games
UNION ALL
SELECT game_id, NULL, NULL FROM raw_games WHERE coalesce(len(genres), 0) = 0
