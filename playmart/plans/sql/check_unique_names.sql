-- uses: typed_staged
SELECT export_no, table_name, member_name, count(*) AS record_count, min(record_id) AS first_record_id
FROM typed_staged WHERE member_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
