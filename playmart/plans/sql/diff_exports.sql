-- uses: typed_staged, staged_cells
WITH contents AS (
    SELECT table_name, record_id,
           list(CASE WHEN column_name IN ('price', 'discount', 'avg_ach_pct') THEN try_cast(fitting AS DOUBLE)::VARCHAR
                     WHEN column_name SIMILAR TO '.*name|about_the_game|release_date' THEN fitting
                     ELSE whole::VARCHAR END ORDER BY column_name) AS content
    FROM staged_cells GROUP BY ALL
), versions AS (
    SELECT export_no, table_name, key, last(content ORDER BY record_id) AS content,
           dense_rank() OVER (PARTITION BY table_name ORDER BY export_no) AS turn
    FROM typed_staged JOIN contents USING (table_name, record_id) WHERE NOT misfit GROUP BY export_no, table_name, key
)
SELECT max(this.export_no) AS export_no, table_name, count(*) FILTER (previous.content IS NULL) AS added_count,
       count(*) FILTER (this.content <> previous.content) AS changed_count,
       count(*) FILTER (this.content = previous.content) AS unchanged_count,
       count(*) FILTER (this.content IS NULL) AS removed_count
FROM versions AS this
FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM versions) AS previous USING (table_name, key, turn)
GROUP BY table_name, turn HAVING count(this.content) > 0
