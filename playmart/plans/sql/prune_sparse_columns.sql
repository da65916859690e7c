-- uses: catalog_cells
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS column_no,
       count(*) FILTER (kind = 'number' AND is_null) AS null_count,
       count(*) FILTER (kind <> 'number' AND (is_null OR is_placeholder
                                              OR cell = if(kind = 'text', 'Unknown', '[Unknown]'))) AS unknown_count
FROM catalog_cells GROUP BY column_name, place
HAVING count(present) = 0 OR count(*) FILTER (is_null OR is_placeholder) * 2 < count(present)
