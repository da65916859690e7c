-- uses: staged_cells
SELECT export_no, table_name, record_id, column_name FROM staged_cells WHERE (in_key OR is_unique_name)
           AND fitting IS NULL
