SELECT game_id, 'https://stats.example.invalid/achievements?gameid=' || game_id AS url FROM raw_games
