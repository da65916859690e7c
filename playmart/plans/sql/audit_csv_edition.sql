WITH split AS (
    SELECT line_id, list_transform(regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                   lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)) AS fields
    FROM catalog_csv
), classified AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM 7 THEN 'malformed'
                   WHEN NOT (regexp_full_match(fields[1], '\d{1,18}') AND regexp_full_match(fields[4], '\d*')
                             AND regexp_full_match(fields[5], '(\d+(\.\d+)?)?')) THEN 'shifted' END AS damage,
           CASE WHEN damage IS NULL THEN try_cast(fields[1] AS BIGINT) END AS game_id
    FROM split
)
SELECT line_id, game_id,
       coalesce(damage, CASE WHEN source_pos IS NULL THEN 'unknown_game'
                             WHEN fields[2] <> coalesce(name, '') OR try_cast(fields[5] AS DOUBLE) IS DISTINCT
                             FROM price
                                 THEN 'differs' ELSE 'ok' END) AS verdict
FROM classified LEFT JOIN raw_games USING (game_id)
