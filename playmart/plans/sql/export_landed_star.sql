-- uses: keyed_genres
UNPIVOT (
    SELECT count(DISTINCT game_id) AS dim_games, count(DISTINCT genre_id) AS dim_genres,
           count(DISTINCT publisher_id) AS dim_publishers, count(DISTINCT developer_id) AS dim_developers,
           count(DISTINCT date_id) AS dim_date, count(*) AS bridge_game_genres, dim_games AS fact_game_statistics,
           count(DISTINCT game_id) FILTER (avg_ach_pct IS NOT NULL) AS fact_achievements
    FROM keyed_genres WHERE download = 'landed'
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
