-- uses: games
SELECT * FROM (SELECT game_id, release_date, price, achievements, peak_ccu, average_playtime_forever,
           discount FROM games)
WHERE COLUMNS(*) IS NOT NULL
