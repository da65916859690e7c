-- uses: keyed_genres
SELECT game_id, genre_id FROM keyed_genres WHERE download = 'landed'
