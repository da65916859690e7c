-- uses: top_scores
SELECT game_id, avg_ach_pct FROM top_scores WHERE download = 'landed'
