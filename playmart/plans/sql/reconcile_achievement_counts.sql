-- uses: scored_answers
SELECT game_id, achievements AS catalog_count, service_count,
       CASE WHEN achievements = service_count THEN 'agrees' WHEN achievements <> service_count THEN 'differs'
            WHEN service_count IS NULL THEN 'unconfirmed' ELSE 'only_in_service' END AS verdict
FROM raw_games
LEFT JOIN (SELECT game_id, arg_min(element_count, recency) AS service_count FROM scored_answers WHERE usable GROUP BY 1)
    USING (game_id)
