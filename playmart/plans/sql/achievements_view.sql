-- uses: games, enrich_top_games
SELECT row_number() OVER (ORDER BY avg_ach_pct DESC, game_id) AS sort_pos,
       name AS game_name, avg_ach_pct, achievements, average_playtime_forever, peak_ccu
FROM games JOIN enrich_top_games USING (game_id)
