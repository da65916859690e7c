-- uses: listed_games
SELECT genre_name, count(*) AS game_count, avg(price) AS avg_price, sum(peak_ccu)::BIGINT AS total_peak_ccu
FROM (SELECT *, unnest(genres) AS genre_name FROM listed_games) GROUP BY genre_name
