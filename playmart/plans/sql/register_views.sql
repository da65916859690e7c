-- uses: dashboard_view, genre_view, popularity_view, achievements_view
SELECT 'dashboard_view' AS view_name, count(*) AS row_count FROM dashboard_view
UNION ALL SELECT 'genre_view', count(*) FROM genre_view
UNION ALL SELECT 'popularity_view', count(*) FROM popularity_view
UNION ALL SELECT 'achievements_view', count(*) FROM achievements_view
