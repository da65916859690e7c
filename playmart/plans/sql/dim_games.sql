-- uses: games
SELECT game_id, name, required_age, about_the_game FROM games
