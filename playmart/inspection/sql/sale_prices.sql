SELECT game_id, discount * 0.01::DOUBLE AS discount,
       price * (100 - raw_games.discount) / 100 AS sale_price FROM raw_games
