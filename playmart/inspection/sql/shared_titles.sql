-- uses: games
SELECT name, count(*) AS record_count FROM games GROUP BY name HAVING count(*) > 1
