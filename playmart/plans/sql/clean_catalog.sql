-- uses: games
SELECT game_id, name, required_age, about_the_game, release_date, array_to_string(developers, '|') AS developers,
       array_to_string(publishers, '|') AS publishers, array_to_string(genres, '|') AS genres,
       developer_name, publisher_name, price, achievements, peak_ccu, average_playtime_forever, discount,
       metacritic_score, user_score
FROM games
