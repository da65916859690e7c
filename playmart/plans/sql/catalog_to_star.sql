-- uses: keyed_genres
SELECT game_id, name, required_age, about_the_game, developer_id, developer_name, publisher_id, publisher_name,
       date_id, release_date, string_agg(genre_id, ',' ORDER BY genre_id) AS genre_ids,
       price, achievements, peak_ccu, average_playtime_forever, discount
FROM keyed_genres WHERE download = 'later'
GROUP BY ALL
