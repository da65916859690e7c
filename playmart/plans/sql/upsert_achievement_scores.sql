-- uses: scored_answers
SELECT game_id, avg_ach_pct, fetched_at, lead(avg_ach_pct) OVER newest_first AS previous_pct
FROM scored_answers WHERE usable
WINDOW newest_first AS (PARTITION BY game_id ORDER BY recency)
QUALIFY row_number() OVER newest_first = 1
