-- uses: game_genres
SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY peak_ccu DESC NULLS LAST,
           game_id)::INT AS rank_no,
       game_id, name AS game_name, peak_ccu, price,
       peak_ccu / nullif(sum(peak_ccu) OVER (PARTITION BY genre_name), 0) AS genre_share
FROM game_genres QUALIFY rank_no <= 10
