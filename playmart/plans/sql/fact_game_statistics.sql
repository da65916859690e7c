-- uses: keyed_games
SELECT game_id, developer_id, publisher_id, date_id, price, achievements, peak_ccu, average_playtime_forever, discount
FROM keyed_games WHERE download = 'landed'
