-- Range, median and mean of each measure before trimming.
WITH listings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(selling_price) THEN trunc(selling_price * 1000) END AS selling_price,
        CASE WHEN isfinite(present_price) THEN trunc(present_price * 1000) END AS present_price
    )
    FROM used_cars
),
cells AS (
    SELECT listing_id,
        unnest([1, 2, 3, 4]) AS position,
        unnest(['model_year', 'selling_price', 'present_price', 'kms_driven']) AS column_name,
        unnest([model_year, selling_price, present_price, kms_driven]) AS value
    FROM listings
)
SELECT column_name, min(value) AS minimum, max(value) AS maximum, median(value) AS median,
    avg(value) AS mean
FROM cells
GROUP BY ALL
