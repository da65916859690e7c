-- uses: games, readings
SELECT game_id, row_number() OVER (ORDER BY player_count DESC, game_id) AS rank_no, name AS game_name, price,
       player_count AS current_players, observed_at, if(peak_ccu > 0, player_count / peak_ccu, NULL) AS share_of_peak
FROM (SELECT * FROM readings QUALIFY row_number()
    OVER (PARTITION BY game_id ORDER BY observed_at DESC, reading_id DESC) = 1)
JOIN games USING (game_id)
