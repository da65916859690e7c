-- uses: catalog_cells
SELECT column_name, count(x) AS value_count, count(*) FILTER (x = 0) AS zero_count, count(DISTINCT x) AS distinct_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM (SELECT column_name, try_cast(cell AS DOUBLE) AS x FROM catalog_cells WHERE column_type IN ('INTEGER', 'DOUBLE'))
GROUP BY column_name
