SELECT row_number() OVER (ORDER BY source_pos, game_id)::INT AS row_no, game_id, name, release_date, price, peak_ccu
FROM raw_games QUALIFY row_no <= 5
