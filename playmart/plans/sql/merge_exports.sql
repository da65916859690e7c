-- uses: typed_staged, staged_cells
WITH newest AS (
    SELECT * FROM typed_staged WHERE NOT misfit AND NOT lacks_required
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY export_no DESC, record_id DESC) = 1
), named AS (
    SELECT * FROM newest
    QUALIFY member_name IS NULL OR row_number() OVER (PARTITION BY table_name, member_name ORDER BY key) = 1
), orphaned AS (
    SELECT DISTINCT table_name, record_id FROM staged_cells
    WHERE parent_table IS NOT NULL AND whole IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM named WHERE named.table_name = parent_table AND named.key[1] = whole)
)
SELECT typed_staged.export_no, table_name, record_id,
       CASE WHEN typed_staged.misfit THEN 'misfit' WHEN typed_staged.lacks_required THEN 'null_required'
            WHEN newest.record_id IS NULL THEN 'superseded' WHEN named.record_id IS NULL THEN 'name_taken'
            WHEN orphaned.record_id IS NOT NULL THEN 'orphan' ELSE 'kept' END AS outcome
FROM typed_staged
LEFT JOIN newest USING (table_name, record_id)
LEFT JOIN named USING (table_name, record_id)
LEFT JOIN orphaned USING (table_name, record_id)
