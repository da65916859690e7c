-- uses: keyed_games
SELECT DISTINCT developer_id, developer_name FROM keyed_games WHERE download = 'landed'
