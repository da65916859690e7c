-- The ids of all rows of the three feeds.
SELECT 'api_responses' AS feed, response_id AS row_id, game_id FROM api_responses
UNION ALL SELECT 'game_updates', update_id, game_id FROM game_updates
UNION ALL SELECT 'player_counts', reading_id, game_id FROM player_counts
