-- Each landed game once per distinct genre.
-- uses: games
SELECT *, unnest(list_distinct(genres)) AS genre_name FROM games
