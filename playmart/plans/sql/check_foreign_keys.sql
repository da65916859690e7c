-- uses: staged_cells
WITH pointers AS (
    SELECT *, (SELECT max(export_no) FROM staged_cells
               WHERE table_name = child.parent_table AND export_no <= child.export_no) AS parent_export
    FROM staged_cells AS child WHERE parent_table IS NOT NULL AND whole IS NOT NULL
)
SELECT export_no, table_name, record_id, column_name, parent_table, whole AS missing_id
FROM pointers
WHERE NOT EXISTS (SELECT 1 FROM staged_cells WHERE in_key AND table_name = pointers.parent_table
                                               AND export_no = pointers.parent_export AND whole = pointers.whole)
