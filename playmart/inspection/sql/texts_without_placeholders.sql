SELECT game_id, if(COLUMNS('^(name|about_the_game|release_date|notes)$') IN ('', '[]', 'null', 'N/A', 'None', 'NaN'),
                   NULL, COLUMNS('^(name|about_the_game|release_date|notes)$')) AS '\0'
FROM raw_games
