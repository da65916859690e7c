-- A dimension holds its latest sound export. A dependant holds its latest loaded one, unless a parent came since.
-- uses: declared_tables, typed_staged, staged_cells
WITH batches AS (
    SELECT export_no, table_name, count(*) AS staged_count,
           NOT bool_or(misfit OR lacks_required) AND count(DISTINCT key) = count(*)
               AND count(DISTINCT member_name) = count(member_name) AS sound
    FROM typed_staged GROUP BY export_no, table_name
), pointers AS (
    SELECT *, (SELECT max(export_no) FROM batches
               WHERE sound AND table_name = child.parent_table AND export_no <= child.export_no) AS parent_export
    FROM staged_cells AS child WHERE parent_table IS NOT NULL
), dangling AS (
    SELECT export_no, table_name FROM pointers
    WHERE whole IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staged_cells WHERE in_key AND table_name = pointers.parent_table
                                                   AND export_no = pointers.parent_export AND whole = pointers.whole)
), loads AS (
    SELECT * FROM batches ANTI JOIN dangling USING (export_no, table_name) WHERE sound
), sizes AS (
    SELECT export_no, table_name, staged_count AS size FROM loads
    UNION ALL
    SELECT loads.export_no, child.table_name, 0
    FROM loads JOIN (SELECT DISTINCT table_name, parent_table FROM pointers) AS child ON parent_table = loads.table_name
), turns AS (
    SELECT DISTINCT export_no, declared_tables.table_name FROM batches, declared_tables
)
SELECT export_no, table_name,
       CASE WHEN loads.sound THEN 'loaded' WHEN batches.sound IS NULL THEN 'skipped' ELSE 'failed' END AS status,
       coalesce(batches.staged_count, 0) AS staged_count,
       coalesce((SELECT last(size ORDER BY export_no, size) FROM sizes
                 WHERE table_name = turns.table_name AND export_no <= turns.export_no), 0) AS row_count
FROM turns LEFT JOIN batches USING (export_no, table_name) LEFT JOIN loads USING (export_no, table_name)
