SELECT game_id, average_playtime_forever,
       row_number() OVER (ORDER BY average_playtime_forever DESC NULLS FIRST, game_id) AS sort_pos
FROM raw_games
