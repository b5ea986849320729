-- Counts on a ten-by-ten grid for each pair of measures of trimmed listings.
WITH listings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(selling_price) THEN trunc(selling_price * 1000) END AS selling_price,
        CASE WHEN isfinite(present_price) THEN trunc(present_price * 1000) END AS present_price
    )
    FROM used_cars
),
kept AS (
    SELECT *,
        CASE WHEN model_year < 2013 THEN 'Old' ELSE 'New' END AS age,
        (present_price - selling_price) / nullif(present_price, 0) AS loss,
        CASE WHEN kms_driven >= 0 AND kms_driven < 80000
            THEN (kms_driven // 20000 * 20000) || '-' || (kms_driven // 20000 * 20000 + 20000)
        END AS kms_band
    FROM listings
    WHERE model_year >= 2006 AND selling_price <= 14000 AND present_price <= 21000
        AND kms_driven <= 90000
),
cells AS (
    SELECT listing_id,
        unnest([1, 2, 3, 4]) AS position,
        unnest(['model_year', 'selling_price', 'present_price', 'kms_driven']) AS column_name,
        unnest([model_year, selling_price, present_price, kms_driven]) AS value
    FROM kept
),
binned AS (
    SELECT listing_id, position, column_name,
        CASE WHEN min(value) OVER own = max(value) OVER own THEN 0 ELSE least(9, floor(
            (value - min(value) OVER own) / (max(value) OVER own - min(value) OVER own) * 10
        )) END::INT AS bin
    FROM cells
    WINDOW own AS (PARTITION BY column_name)
)
SELECT x.column_name AS x_column, y.column_name AS y_column, x.bin AS x_bin, y.bin AS y_bin,
    count(*) AS listings
FROM binned AS x JOIN binned AS y ON x.listing_id = y.listing_id AND x.position < y.position
GROUP BY ALL
