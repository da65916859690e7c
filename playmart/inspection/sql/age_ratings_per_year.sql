-- uses: games
SELECT year(release_date)::INT AS release_year, required_age, count(*) AS game_count FROM games GROUP BY ALL
