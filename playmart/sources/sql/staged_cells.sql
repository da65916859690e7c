-- Each field of a well-formed record. `fitting` is its text if that fits the declared type.
-- uses: split_staged
WITH quoted AS (
    SELECT export_no, table_name, record_id, load_order, primary_key,
           unnest(csv_columns) AS column_name, unnest(fields) AS field
    FROM split_staged WHERE NOT malformed
), plain AS (
    SELECT *, nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS raw_value
    FROM quoted
)
SELECT *,
       CASE WHEN CASE
           WHEN column_name LIKE '%name' OR column_name = 'about_the_game' THEN true
           WHEN column_name = 'release_date'
               THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') AND year(try_cast(raw_value AS DATE)) > 0
           WHEN column_name IN ('price', 'discount', 'avg_ach_pct')
               THEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(raw_value AS DOUBLE))
           WHEN NOT regexp_full_match(raw_value, '[+-]?\d+(\.0+)?') THEN false
           WHEN column_name LIKE '%_id' THEN try_cast(split_part(raw_value, '.', 1) AS BIGINT) IS NOT NULL
           ELSE try_cast(split_part(raw_value, '.', 1) AS INT) IS NOT NULL
       END THEN raw_value END AS fitting,
       try_cast(split_part(fitting, '.', 1) AS BIGINT) AS whole,
       list_contains(primary_key, column_name) AS in_key,
       column_name IN ('genre_name', 'publisher_name', 'developer_name') AS is_unique_name,
       CASE WHEN load_order > 5 THEN MAP {'game_id': 'dim_games', 'genre_id': 'dim_genres', 'date_id': 'dim_date',
           'developer_id': 'dim_developers', 'publisher_id': 'dim_publishers'}[column_name] END AS parent_table
FROM plain
