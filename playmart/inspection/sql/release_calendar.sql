-- uses: games
SELECT year(release_date)::INT AS release_year, month(release_date)::INT AS release_month,
       day(release_date)::INT AS release_day, count(*) AS game_count
FROM games WHERE release_date IS NOT NULL GROUP BY release_date
