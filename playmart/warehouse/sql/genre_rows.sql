-- The genre view of each download.
-- uses: keyed_genres
SELECT download, genre_name, count(DISTINCT game_id) AS game_count, avg(price) AS avg_price,
       sum(peak_ccu)::BIGINT AS total_peak_ccu, avg(avg_ach_pct) AS avg_achievement_pct,
       row_number() OVER (PARTITION BY download ORDER BY sum(peak_ccu) DESC NULLS FIRST, genre_name) AS sort_pos
FROM keyed_genres GROUP BY download, genre_name
