-- uses: typed_staged
SELECT record_id, export_no, wholes['game_id'] AS game_id, texts['name'] AS name,
       wholes['required_age']::INT AS required_age, texts['about_the_game'] AS about_the_game, misfit
FROM typed_staged WHERE table_name = 'dim_games' AND NOT malformed
