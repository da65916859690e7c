-- uses: enrich_top_games
SELECT game_id, peak_ccu, achievements, avg_ach_pct FROM raw_games LEFT JOIN enrich_top_games USING (game_id)
