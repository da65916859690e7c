-- uses: game_genres, listed_games
WITH old_links AS (SELECT game_id, genre_name FROM game_genres),
     new_links AS (SELECT game_id, unnest(genres) AS genre_name FROM listed_games)
SELECT *, 'insert' AS change_type FROM (FROM new_links EXCEPT FROM old_links)
UNION ALL
SELECT *, 'delete' FROM (FROM old_links EXCEPT FROM new_links)
