-- uses: game_genres
WITH known AS (
    SELECT game_id, genre_name, peak_ccu, count(*) OVER (PARTITION BY genre_name) AS own_count
    FROM game_genres WHERE genre_name <> 'Unknown'
)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS game_count,
       count(*) * (SELECT count(DISTINCT game_id) FROM known) / (a.own_count * b.own_count) AS lift,
       avg(a.peak_ccu) AS avg_peak_ccu
FROM known AS a JOIN known AS b ON a.game_id = b.game_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name, a.own_count, b.own_count
