-- uses: later_games
SELECT game_id, name, required_age, about_the_game, file_id FROM later_games
