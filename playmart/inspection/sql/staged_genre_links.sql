-- uses: typed_staged
SELECT record_id, export_no, wholes['game_id'] AS game_id, wholes['genre_id'] AS genre_id
FROM typed_staged WHERE table_name = 'bridge_game_genres' AND NOT malformed
