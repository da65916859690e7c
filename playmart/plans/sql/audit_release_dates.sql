-- uses: games
SELECT coalesce(release_date, '') AS raw_text, count(*) AS game_count,
       count(*) / (SELECT count(*) FROM raw_games) AS game_share, coalesce(sum(peak_ccu), 0)::BIGINT AS total_peak_ccu,
       first(game_id ORDER BY peak_ccu DESC NULLS LAST, game_id) AS top_game_id
FROM raw_games WHERE game_id IN (SELECT game_id FROM games WHERE release_date IS NULL)
GROUP BY 1
