-- uses: games, enrich_top_games
SELECT game_id, name AS game_name, achievements * avg_ach_pct / 100 AS earned_per_player
FROM games JOIN enrich_top_games USING (game_id)
