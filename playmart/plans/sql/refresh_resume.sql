-- uses: keyed_genres, dashboard_rows
WITH sizes AS (
    SELECT count(DISTINCT game_id) AS dim_games, count(DISTINCT genre_id) AS dim_genres,
           count(DISTINCT publisher_id) AS dim_publishers, count(DISTINCT developer_id) AS dim_developers,
           count(DISTINCT date_id) AS dim_date, count(*) AS bridge_game_genres, dim_games AS fact_game_statistics,
           count(DISTINCT game_id) FILTER (avg_ach_pct IS NOT NULL) AS fact_achievements,
           (SELECT count(*) FROM dashboard_rows WHERE download = 'later') AS dashboard_view,
           dim_genres AS genre_view, dim_games AS popularity_view, fact_achievements AS achievements_view
    FROM keyed_genres WHERE download = 'later'
)
SELECT object_name, CASE WHEN object_name LIKE '%view' THEN 'view' ELSE 'table' END AS object_kind, row_count
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME object_name VALUE row_count)
