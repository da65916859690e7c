-- Each staged record with its key, unique name and faults, and its values by column name.
-- uses: split_staged, staged_cells
SELECT export_no, table_name, record_id, load_order, malformed, key, member_name, wholes, texts,
       malformed OR loses_value AS misfit, coalesce(lacks_required, false) AS lacks_required
FROM split_staged
LEFT JOIN (
    SELECT table_name, record_id,
           list(whole ORDER BY column_name) FILTER (in_key) AS key,
           any_value(fitting) FILTER (is_unique_name) AS member_name,
           bool_or(raw_value IS NOT NULL AND fitting IS NULL) AS loses_value,
           bool_or((in_key OR is_unique_name) AND fitting IS NULL) AS lacks_required,
           map_from_entries(list((column_name, whole))) AS wholes,
           map_from_entries(list((column_name, fitting))) AS texts
    FROM staged_cells GROUP BY table_name, record_id
) USING (table_name, record_id)
