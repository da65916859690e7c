-- uses: game_genres
WITH ranked AS (
    SELECT genre_name, price, peak_ccu,
           (rank() OVER by_price + count(*) OVER by_price) / 2 AS price_rank,
           (rank() OVER by_peak + count(*) OVER by_peak) / 2 AS peak_rank
    FROM game_genres WHERE price IS NOT NULL AND peak_ccu IS NOT NULL
    WINDOW by_price AS (PARTITION BY genre_name ORDER BY price), by_peak AS (PARTITION BY genre_name ORDER BY peak_ccu)
)
SELECT genre_name, count(*) AS game_count,
       if(count(DISTINCT price) > 1 AND count(DISTINCT peak_ccu) > 1, corr(price, peak_ccu), NULL) AS pearson,
       if(count(DISTINCT price) > 1 AND count(DISTINCT peak_ccu) > 1, corr(price_rank, peak_rank), NULL) AS spearman
FROM ranked GROUP BY genre_name
