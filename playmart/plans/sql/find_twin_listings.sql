-- uses: games
SELECT game_id, min(game_id) OVER twins AS first_game_id, count(*) OVER twins AS group_size,
       count(DISTINCT [price, achievements, peak_ccu, average_playtime_forever, discount])
           OVER twins = 1 AS same_measures
FROM games WHERE name <> 'Unknown'
WINDOW twins AS (PARTITION BY name, developer_name, publisher_name, release_date)
QUALIFY group_size > 1
