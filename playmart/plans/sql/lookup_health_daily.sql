-- uses: scored_answers
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*) AS request_count,
       count(DISTINCT game_id) AS game_count,
       count(*) FILTER (usable) AS usable_count, count(*) FILTER (status = 200 AND NOT usable) AS unusable_count,
       count(*) FILTER (status = 429) AS throttled_count, count(*) FILTER (status = 403) AS refused_count,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 403, 429)) AS failed_count
FROM scored_answers GROUP BY 1
