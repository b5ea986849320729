-- Type and missing values of each column.
WITH columns AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS position, column_type
    FROM (DESCRIBE insurance_claims)
),
cells AS (
    SELECT *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM insurance_claims)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT column_name, position,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    count(is_row) AS table_rows,
    count(value) FILTER (column_type <> 'DOUBLE' OR value NOT LIKE '%nan') AS present,
    table_rows - present AS missing, table_rows > present AS has_missing
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, position, column_type
