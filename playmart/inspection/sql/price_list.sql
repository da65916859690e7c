SELECT game_id, name AS game_name, price AS list_price, discount AS discount_percent FROM raw_games
