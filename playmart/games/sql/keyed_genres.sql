-- The keyed games of each download, once per distinct genre and with that genre's key.
-- uses: keyed_games
SELECT *, dense_rank() OVER (PARTITION BY download ORDER BY genre_name) AS genre_id
FROM (SELECT *, unnest(list_distinct(genres)) AS genre_name FROM keyed_games)
