WITH listed AS (SELECT file_id, json_keys(CASE WHEN json_valid(body) THEN body END) AS keys FROM catalog_files)
SELECT *, CASE WHEN regexp_full_match(key, '\d{1,18}') THEN try_cast(key AS BIGINT) END AS game_id
FROM (SELECT file_id, generate_subscripts(keys, 1)::INT AS place, unnest(keys) AS key FROM listed)
