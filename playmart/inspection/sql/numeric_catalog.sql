SELECT * EXCLUDE (name, about_the_game, release_date, developers, publishers, genres, notes) FROM raw_games
