SELECT game_id, peak_ccu FROM raw_games ORDER BY peak_ccu DESC NULLS LAST, game_id LIMIT 500
