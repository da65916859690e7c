-- uses: split_staged, staged_cells
SELECT export_no, table_name, record_id, '*' AS column_name, csv_text AS raw_value FROM split_staged WHERE malformed
UNION ALL
SELECT export_no, table_name, record_id, column_name, raw_value
FROM staged_cells WHERE raw_value IS NOT NULL AND fitting IS NULL
