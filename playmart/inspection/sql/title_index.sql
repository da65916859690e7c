-- uses: games
SELECT row_number() OVER (ORDER BY name) AS title_no, name, count(*) AS game_count FROM games GROUP BY name
