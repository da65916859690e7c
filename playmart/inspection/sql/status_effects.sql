-- uses: scored_answers
SELECT status, CASE WHEN usable THEN 'scored' WHEN status = 429 THEN 'dropped' ELSE 'zero' END AS effect,
       count(*) AS answer_count
FROM scored_answers GROUP BY ALL
