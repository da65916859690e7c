-- Of a game's updates at one instant, the one that counts.
SELECT * FROM game_updates QUALIFY row_number() OVER (PARTITION BY game_id, changed_at ORDER BY update_id DESC) = 1
