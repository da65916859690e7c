-- Each answer once, with its elements if usable, its score, and `recency`, which is 1 for a game's last.
WITH listed AS (
    SELECT DISTINCT *, json_extract(CASE WHEN status = 200 AND json_valid(body) THEN body END,
                                    '$.achievementpercentages.achievements[*]') AS items
    FROM api_responses
), classified AS (
    SELECT *, coalesce(list_distinct(list_transform(items, lambda x: coalesce(json_type(x), ''))) = ['OBJECT'],
               false) AS usable
    FROM listed
), valued AS (
    SELECT *, list_transform(CASE WHEN usable THEN items END, lambda x:
        CASE WHEN regexp_full_match(x ->> 'percent', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(x ->> 'percent' AS DOUBLE))
             THEN try_cast(x ->> 'percent' AS DOUBLE) END) AS percents
    FROM classified
)
SELECT *,
       len(percents)::INT AS element_count,
       coalesce(printf('%.2f', list_reduce(percents, lambda total, x: total + coalesce(x, 0), 0::DOUBLE)
                               / len(percents))::DOUBLE, 0) AS avg_ach_pct,
       row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC) AS recency
FROM valued
