-- uses: scored_answers
WITH failures AS (
    SELECT * FROM scored_answers
    QUALIFY bool_and(status IS NULL OR status = 429 OR status BETWEEN 500 AND 599)
        OVER (PARTITION BY game_id ORDER BY recency)
)
SELECT game_id, row_number() OVER (ORDER BY peak_ccu DESC NULLS LAST, game_id) AS queue_pos, count(*) AS failure_count,
       min(fetched_at) AS failing_since, max(status) FILTER (recency = 1) AS last_status
FROM failures JOIN raw_games USING (game_id) GROUP BY game_id, peak_ccu
