-- uses: document_games
SELECT game_id, source_pos, name, required_age, about_the_game, release_date,
       CASE WHEN developers IS NOT NULL THEN coalesce(array_to_string(developers, '|'), '') END AS developers,
       CASE WHEN publishers IS NOT NULL THEN coalesce(array_to_string(publishers, '|'), '') END AS publishers,
       CASE WHEN genres IS NOT NULL THEN coalesce(array_to_string(genres, '|'), '') END AS genres,
       price, achievements, peak_ccu, average_playtime_forever, discount, metacritic_score, user_score
FROM document_games
