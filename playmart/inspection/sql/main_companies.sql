-- uses: games
SELECT game_id, developer_name, len(developers[2:])::INT AS further_developers,
       publisher_name, len(publishers[2:])::INT AS further_publishers
FROM games
