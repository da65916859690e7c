-- Catalogue rows, which have no changed_at, and all distinct updates, with cleaned genres.
WITH states AS (
    SELECT game_id, false AS delisted, genres, price, achievements, peak_ccu, average_playtime_forever, discount
    FROM raw_games
    UNION BY NAME
    SELECT * EXCLUDE (received_at) FROM game_updates
), filtered AS (
    SELECT * REPLACE (list_filter(genres, lambda x:
        lower(regexp_replace(x, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            NOT IN ('', '[]', 'null', 'n/a', 'none', 'na', 'nan')) AS genres)
    FROM states
)
SELECT * REPLACE (CASE WHEN len(genres) > 0 THEN list_distinct(genres) ELSE ['Unknown'] END AS genres) FROM filtered
