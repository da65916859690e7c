-- uses: keyed_genres
SELECT DISTINCT genre_id, genre_name FROM keyed_genres WHERE download = 'landed'
