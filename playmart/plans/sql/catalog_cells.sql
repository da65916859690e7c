-- Every cell of the raw catalogue as text; a column of an empty table gives one row with `present` null.
WITH declared AS (
    SELECT column_name, column_type, row_number() OVER () AS place,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'VARCHAR[]' THEN 'list' ELSE 'number' END AS kind
    FROM (DESCRIBE raw_games)
), cells AS (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_games) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT *, present AND cell IS NULL AS is_null,
       kind = 'text' AND cell IN ('', '[]', 'null', 'N/A', 'None', 'NaN') AS is_placeholder
FROM declared LEFT JOIN cells USING (column_name)
