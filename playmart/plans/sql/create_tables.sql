-- uses: declared_tables, split_staged
SELECT table_name, 0::BIGINT AS row_count, count(record_id) AS staged_count
FROM declared_tables LEFT JOIN split_staged USING (table_name) GROUP BY table_name
