-- uses: games
SELECT raw_games.release_date AS raw_text, count(*) AS game_count, games.release_date
FROM raw_games JOIN games USING (game_id) GROUP BY ALL
