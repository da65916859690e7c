-- uses: feed_rows
SELECT feed, game_id, count(*) AS row_count FROM feed_rows ANTI JOIN raw_games USING (game_id) GROUP BY ALL
