-- uses: game_genres
SELECT genre_name, game_id, price, peak_ccu FROM game_genres
