-- uses: staged_cells
SELECT export_no, table_name, column_name,
       CASE WHEN count(raw_value) = 0 THEN 'empty'
            WHEN count(raw_value) = count(try_cast(raw_value AS BIGINT)) FILTER (regexp_full_match(raw_value,
                '[+-]?\d+'))
                THEN 'bigint'
            WHEN count(raw_value) = count(*) FILTER (regexp_full_match(raw_value,
                '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                                     AND isfinite(try_cast(raw_value AS DOUBLE)))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(raw_value) AS value_count, count(*) - count(raw_value) AS null_count
FROM staged_cells GROUP BY export_no, table_name, column_name
