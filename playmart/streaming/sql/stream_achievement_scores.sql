-- uses: scored_answers
SELECT game_id, avg_ach_pct, response_id
FROM scored_answers SEMI JOIN raw_games USING (game_id)
WHERE status IS DISTINCT FROM 429
QUALIFY recency = min(recency) OVER (PARTITION BY game_id)
