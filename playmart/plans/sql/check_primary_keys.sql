-- uses: typed_staged
SELECT export_no, table_name,
       array_to_string(list_transform(key, lambda part: coalesce(part::VARCHAR, 'null')), ',') AS key_value,
       CASE WHEN list_count(key) < len(key) THEN 'null_key' ELSE 'repeated' END AS problem, count(*) AS record_count
FROM typed_staged WHERE NOT malformed
GROUP BY export_no, table_name, key
HAVING count(*) > 1 OR list_count(key) < len(key)
