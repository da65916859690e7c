-- Up to the first failure every earlier record is stored, so a record is checked against all earlier ones.
-- uses: declared_tables, typed_staged, staged_cells
WITH faults AS (
    SELECT export_no, load_order FROM typed_staged
    QUALIFY misfit OR lacks_required OR count(*) OVER (PARTITION BY table_name, key ORDER BY export_no) > 1
         OR count(member_name) OVER (PARTITION BY table_name, member_name ORDER BY export_no) > 1
    UNION ALL
    SELECT export_no, load_order FROM staged_cells AS child
    WHERE parent_table IS NOT NULL AND whole IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staged_cells WHERE in_key AND table_name = child.parent_table
                                                   AND export_no <= child.export_no AND whole = child.whole)
), turns AS (
    SELECT export_no, table_name, count(record_id) AS staged_count,
           CASE WHEN [export_no, load_order] > (SELECT min([export_no, load_order]) FROM faults) THEN 'not_run'
                WHEN [export_no, load_order] = (SELECT min([export_no, load_order]) FROM faults) THEN 'failed'
                WHEN count(record_id) = 0 THEN 'skipped' ELSE 'appended' END AS status
    FROM (SELECT * FROM (SELECT DISTINCT export_no FROM typed_staged), declared_tables)
    LEFT JOIN typed_staged USING (export_no, table_name, load_order)
    GROUP BY export_no, table_name, load_order
)
SELECT export_no, table_name, status,
       sum(if(status = 'appended', staged_count, 0))
           OVER (PARTITION BY table_name ORDER BY export_no)::BIGINT AS row_count
FROM turns
