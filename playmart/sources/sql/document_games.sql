-- The typed games of the catalogue documents.
WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END AS body FROM catalog_files
), entries AS (
    SELECT file_id, unnest(json_keys(body)) AS key, unnest(json_extract(body, '$.*')) AS record,
           unnest(range(len(json_keys(body)))) AS place
    FROM documents WHERE json_type(body) = 'OBJECT'
), records AS (
    SELECT key::BIGINT AS game_id, min([file_id, place]) AS first_place, max(file_id) AS file_id,
           last(record ORDER BY file_id, place) AS record
    FROM entries WHERE regexp_full_match(key, '\d{1,18}') AND json_type(record) = 'OBJECT'
    GROUP BY 1
), texts AS (
    SELECT game_id, row_number() OVER (ORDER BY first_place) AS source_pos, file_id,
           record ->> 'name' AS name, record ->> 'about_the_game' AS about_the_game,
           record ->> 'release_date' AS release_date,
           CASE WHEN json_type(record, 'developers') = 'ARRAY' THEN record ->> '$.developers[*]' END AS developers,
           CASE WHEN json_type(record, 'publishers') = 'ARRAY' THEN record ->> '$.publishers[*]' END AS publishers,
           CASE WHEN json_type(record, 'genres') = 'ARRAY' THEN record ->> '$.genres[*]' END AS genres,
           list_transform(
               record ->> ['price', 'discount', 'required_age', 'achievements', 'peak_ccu',
                           'average_playtime_forever', 'metacritic_score', 'user_score'],
               lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS numbers,
           list_transform(numbers, lambda x: CASE WHEN x = floor(x) THEN try_cast(x AS INT) END) AS ints
    FROM records
)
SELECT * EXCLUDE (numbers, ints), numbers[1] AS price, numbers[2] AS discount, ints[3] AS required_age,
       ints[4] AS achievements, ints[5] AS peak_ccu, ints[6] AS average_playtime_forever,
       ints[7] AS metacritic_score, ints[8] AS user_score
FROM texts
