-- The trimmed listings with their derived columns and indicators.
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
SELECT listing_id, model_year, selling_price::BIGINT AS selling_price,
    present_price::BIGINT AS present_price, kms_driven, age, loss, kms_band,
    (fuel_type IS NOT DISTINCT FROM 'CNG')::INT AS cng,
    (fuel_type IS NOT DISTINCT FROM 'Diesel')::INT AS diesel,
    (fuel_type IS NOT DISTINCT FROM 'Petrol')::INT AS petrol,
    (transmission IS NOT DISTINCT FROM 'Automatic')::INT AS automatic,
    (transmission IS NOT DISTINCT FROM 'Manual')::INT AS manual,
    (seller_type IS NOT DISTINCT FROM 'Dealer')::INT AS dealer,
    (seller_type IS NOT DISTINCT FROM 'Individual')::INT AS individual
FROM kept
