-- uses: game_genres, players_at_price
WITH centred AS (
    SELECT game_id, (discount - avg(discount) OVER game) / 100 AS x,
           ln(1.0 + player_count) - avg(ln(1.0 + player_count)) OVER game AS y
    FROM players_at_price WHERE discount IS NOT NULL
    WINDOW game AS (PARTITION BY game_id)
    QUALIFY count(DISTINCT discount) OVER game > 1
)
SELECT genre_name, count(DISTINCT game_id) AS game_count, regr_slope(y, x) AS slope
FROM centred JOIN game_genres USING (game_id) GROUP BY genre_name
