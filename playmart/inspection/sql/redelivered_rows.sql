-- uses: feed_rows
SELECT feed, row_id, count(*) AS record_count FROM feed_rows GROUP BY ALL HAVING count(*) > 1
