-- uses: scored_answers
SELECT response_id, game_id, status, element_count, avg_ach_pct FROM scored_answers WHERE status IS DISTINCT FROM 429
