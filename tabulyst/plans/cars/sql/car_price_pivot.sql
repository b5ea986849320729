-- Mean selling price by age and distance band.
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
)
SELECT age,
    avg(selling_price) FILTER (kms_band = '0-20000') AS kms_0_20000,
    avg(selling_price) FILTER (kms_band = '20000-40000') AS kms_20000_40000,
    avg(selling_price) FILTER (kms_band = '40000-60000') AS kms_40000_60000,
    avg(selling_price) FILTER (kms_band = '60000-80000') AS kms_60000_80000
FROM kept
GROUP BY age
