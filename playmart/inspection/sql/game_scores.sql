SELECT game_id, nullif(metacritic_score, 0) AS metacritic_score, nullif(user_score, 0) AS user_score FROM raw_games
