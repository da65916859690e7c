-- Each game's three lists, raw and cleaned.
-- uses: games
SELECT game_id, unnest(['developers', 'publishers', 'genres']) AS list_name,
       unnest([raw_games.developers, raw_games.publishers, raw_games.genres]) AS raw,
       unnest([games.developers, games.publishers, games.genres]) AS cleaned
FROM raw_games JOIN games USING (game_id)
