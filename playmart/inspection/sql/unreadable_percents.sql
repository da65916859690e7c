-- uses: scored_answers
SELECT item ->> 'percent' AS raw_percent, count(DISTINCT response_id) AS answer_count
FROM (SELECT response_id, unnest(items) AS item, unnest(percents) AS pct FROM scored_answers WHERE usable)
WHERE pct IS NULL GROUP BY 1
