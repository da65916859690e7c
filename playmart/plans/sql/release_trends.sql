-- uses: games, game_genres
WITH years AS (
    SELECT genre_name, year(release_date)::INT AS release_year, count(*) AS game_count, avg(price) AS avg_price
    FROM game_genres WHERE release_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, this.game_count / (SELECT count(*) FROM games
WHERE year(release_date) = this.release_year) AS year_share,
       this.game_count / previous.game_count - 1 AS growth,
       sum(this.game_count) OVER (PARTITION BY this.genre_name ORDER BY this.release_year)::BIGINT AS running_count
FROM years AS this
LEFT JOIN years AS previous ON previous.genre_name = this.genre_name AND previous.release_year = this.release_year - 1
