-- The warehouse tables in load order, with their CSV columns and primary key.
SELECT * FROM (VALUES
    (1, 'dim_games', ['game_id', 'name', 'required_age', 'about_the_game'], ['game_id']),
    (2, 'dim_genres', ['genre_name', 'genre_id'], ['genre_id']),
    (3, 'dim_publishers', ['publisher_name', 'publisher_id'], ['publisher_id']),
    (4, 'dim_developers', ['developer_name', 'developer_id'], ['developer_id']),
    (5, 'dim_date', ['release_date', 'date_id', 'release_year', 'release_month', 'release_day'], ['date_id']),
    (6, 'bridge_game_genres', ['game_id', 'genre_id'], ['game_id', 'genre_id']),
    (7, 'fact_game_statistics', ['game_id', 'developer_id', 'publisher_id', 'date_id', 'price', 'achievements',
                                 'average_playtime_forever', 'discount', 'peak_ccu'], ['game_id']),
    (8, 'fact_achievements', ['game_id', 'avg_ach_pct'], ['game_id'])
) AS declared(load_order, table_name, csv_columns, primary_key)
