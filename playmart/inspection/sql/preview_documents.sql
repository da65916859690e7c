-- uses: document_games
SELECT game_id, name, release_date, price FROM document_games WHERE source_pos <= 5
