-- uses: catalog_cells
SELECT column_name, kind, count(present) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_placeholder) AS placeholder_count,
       row_count - null_count - placeholder_count AS filled_count,
       (null_count + placeholder_count) / nullif(row_count, 0) AS missing_share
FROM catalog_cells GROUP BY column_name, kind
