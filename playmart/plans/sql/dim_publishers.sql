-- uses: keyed_games
SELECT DISTINCT publisher_id, publisher_name FROM keyed_games WHERE download = 'landed'
