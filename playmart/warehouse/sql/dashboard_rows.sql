-- The dashboard table of each download.
-- uses: keyed_genres
SELECT download, name AS game_name, developer_name, publisher_name, release_date,
       year(release_date)::INT AS release_year, month(release_date)::INT AS release_month,
       day(release_date)::INT AS release_day, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres,
       price, achievements, peak_ccu, average_playtime_forever, discount, avg_ach_pct
FROM keyed_genres WHERE release_date IS NOT NULL
GROUP BY ALL
