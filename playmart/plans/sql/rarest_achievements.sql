-- uses: scored_answers
WITH last_usable AS (
    SELECT * FROM scored_answers WHERE usable QUALIFY recency = min(recency) OVER (PARTITION BY game_id)
), elements AS (
    SELECT game_id, unnest(items) AS item, unnest(percents) AS earned_pct,
           unnest(range(len(items))) AS place FROM last_usable
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY earned_pct, place)::INT AS rank_no,
       item ->> 'name' AS achievement_name, earned_pct
FROM elements WHERE earned_pct IS NOT NULL QUALIFY rank_no <= 3
