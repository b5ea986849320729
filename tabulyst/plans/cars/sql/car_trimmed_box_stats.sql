-- Box-plot figures of each measure of trimmed listings.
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
boxes AS (
    SELECT column_name, count(*) AS listings, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
        median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN boxes USING (column_name)
)
SELECT column_name, listings, mean, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
