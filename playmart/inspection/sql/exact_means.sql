-- uses: scored_answers
SELECT response_id, list_reduce(percents, lambda total, x: total + coalesce(x, 0),
           0::DOUBLE) / len(percents) AS mean_pct
FROM scored_answers WHERE usable
