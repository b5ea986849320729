-- A summary row for each converted column.
WITH cells AS (
    SELECT diamond_id, unnest(range(10)) AS position,
        unnest([
            'carat', 'cut', 'color', 'clarity', 'depth_pct', 'table_pct', 'price', 'x', 'y', 'z'
        ]) AS column_name,
        unnest([carat, cut, color, clarity, depth_pct, table_pct, price, x, y, z]) AS text
    FROM diamonds
),
converted AS (
    SELECT *, CASE
        WHEN column_name = 'cut'
            THEN list_position(['Fair', 'Good', 'Very Good', 'Premium', 'Ideal'], text)
        WHEN column_name = 'color' THEN list_position(['D', 'E', 'F', 'G', 'H', 'I', 'J'], text)
        WHEN column_name = 'clarity'
            THEN list_position(['I1', 'SI2', 'SI1', 'VS2', 'VS1', 'VVS2', 'VVS1', 'IF'], text)
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
    END AS value
    FROM cells
)
SELECT column_name, count(*) AS table_rows, count(value) AS present, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_number, max(value) AS max_number
FROM converted
GROUP BY column_name
