-- uses: game_genres
WITH memberships AS (
    SELECT DISTINCT level::INT AS grouping_level, if(level & 4 = 0, genre_name, NULL) AS genre_name,
           if(level & 2 = 0, publisher_name, NULL) AS publisher_name,
           if(level & 1 = 0, year(release_date)::INT, NULL) AS release_year, game_id, price, peak_ccu
    FROM (SELECT *, unnest(range(8)) AS level FROM game_genres)
)
SELECT grouping_level, genre_name, publisher_name, release_year,
       count(*) AS game_count, avg(price) AS avg_price, sum(peak_ccu)::BIGINT AS total_peak_ccu
FROM memberships GROUP BY ALL
