-- uses: scored_answers
SELECT response_id, game_id, generate_subscripts(items, 1)::INT AS place, unnest(items) ->> 'name' AS achievement_name,
       unnest(percents) AS earned_pct
FROM scored_answers WHERE usable
