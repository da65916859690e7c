-- uses: listed_games
SELECT game_id, price, achievements, peak_ccu, average_playtime_forever, discount * 0.01::DOUBLE AS discount,
       update_id, changed_at
FROM listed_games
