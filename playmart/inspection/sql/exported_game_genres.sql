-- uses: typed_staged, merge_exports
WITH kept AS (SELECT * FROM typed_staged JOIN merge_exports USING (table_name, record_id) WHERE outcome = 'kept')
SELECT game.key[1] AS game_id, game.texts['name'] AS name, genre.member_name AS genre_name
FROM (FROM kept WHERE table_name = 'dim_games') AS game
LEFT JOIN (FROM kept WHERE table_name = 'bridge_game_genres') AS link ON link.key[1] = game.key[1]
LEFT JOIN (FROM kept WHERE table_name = 'dim_genres') AS genre ON genre.key[1] = link.key[2]
