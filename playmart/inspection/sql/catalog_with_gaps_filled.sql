-- uses: texts_without_placeholders
SELECT raw_games.* REPLACE (
    coalesce(texts.name, 'Unknown') AS name, coalesce(texts.about_the_game, 'Unknown') AS about_the_game,
    coalesce(texts.release_date, 'Unknown') AS release_date, coalesce(texts.notes, 'Unknown') AS notes,
    if(developers IS NULL, 'Unknown', coalesce(array_to_string(developers, '|'), '')) AS developers,
    if(publishers IS NULL, 'Unknown', coalesce(array_to_string(publishers, '|'), '')) AS publishers,
    if(genres IS NULL, 'Unknown', coalesce(array_to_string(genres, '|'), '')) AS genres)
FROM raw_games JOIN texts_without_placeholders AS texts USING (game_id)
