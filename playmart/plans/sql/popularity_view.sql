-- uses: games
SELECT row_number() OVER (ORDER BY peak_ccu DESC NULLS FIRST, game_id) AS sort_pos,
       name AS game_name, peak_ccu, average_playtime_forever, price
FROM games
