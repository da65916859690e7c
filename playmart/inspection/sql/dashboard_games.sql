-- uses: games
SELECT game_id, developer_name, publisher_name, release_date FROM games WHERE release_date IS NOT NULL
