-- Ten-bin histograms of the measures before trimming.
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
),
ranges AS (
    SELECT column_name, min(value) - (min(value) = max(value))::INT / 2 AS lo,
        max(value) + (min(value) = max(value))::INT / 2 AS hi
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT column_name, least(9, floor((value - lo) / (hi - lo) * 10)) AS bin, count(*) AS listings
    FROM cells JOIN ranges USING (column_name) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, lo, hi, coalesce(listings, 0) AS listings
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
