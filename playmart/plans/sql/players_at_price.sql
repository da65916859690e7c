-- uses: readings, effective_updates
SELECT reading_id, readings.game_id, observed_at, player_count,
       CASE WHEN delisted THEN 'delisted' WHEN NOT delisted THEN 'update'
            WHEN source_pos IS NOT NULL THEN 'catalog' ELSE 'none' END AS price_source,
       CASE price_source WHEN 'update' THEN changed.price WHEN 'catalog' THEN raw_games.price END AS price,
       CASE price_source WHEN 'update' THEN changed.discount WHEN 'catalog' THEN raw_games.discount END AS discount
FROM readings
ASOF LEFT JOIN effective_updates AS changed ON changed.game_id = readings.game_id AND observed_at >= changed_at
LEFT JOIN raw_games ON raw_games.game_id = readings.game_id
