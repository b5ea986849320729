-- Mean loss on the full grid of category level, age and distance band.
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
factors AS (
    SELECT listing_id, age, kms_band, loss,
        unnest(['all', 'transmission', 'seller_type', 'fuel_type']) AS factor,
        unnest(['all', transmission, seller_type, fuel_type]) AS level
    FROM kept
),
grid AS (
    SELECT *
    FROM (SELECT factor, level FROM factors WHERE level IS NOT NULL UNION SELECT 'all', 'all'),
        unnest(['Old', 'New']) AS ages(age),
        unnest(['0-20000', '20000-40000', '40000-60000', '60000-80000']) AS bands(kms_band)
)
SELECT factor, level, age, kms_band, count(listing_id) AS listings, avg(loss) AS mean_loss
FROM grid LEFT JOIN factors USING (factor, level, age, kms_band)
GROUP BY ALL
