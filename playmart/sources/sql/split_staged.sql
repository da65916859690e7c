-- The staged records, split into fields.
-- uses: declared_tables
SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields,
       len(fields) IS DISTINCT FROM len(csv_columns) AS malformed
FROM (SELECT * FROM staged_records WHERE table_name NOT IN ('dim_genres', 'dim_date')
      UNION ALL BY NAME
      SELECT * FROM staged_lookups WHERE table_name IN ('dim_genres', 'dim_date'))
JOIN declared_tables USING (table_name)
