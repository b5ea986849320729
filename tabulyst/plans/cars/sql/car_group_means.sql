-- Mean prices and loss of trimmed listings by sets of categories.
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
grouped AS (
    SELECT
        concat_ws('/',
            CASE grouping(model_year) WHEN 0 THEN 'model_year' END,
            CASE grouping(transmission) WHEN 0 THEN 'transmission' END,
            CASE grouping(seller_type) WHEN 0 THEN 'seller_type' END,
            CASE grouping(age) WHEN 0 THEN 'age' END,
            CASE grouping(fuel_type) WHEN 0 THEN 'fuel_type' END
        ) AS breakdown,
        model_year, transmission, seller_type, fuel_type, age, count(*) AS listings,
        avg(selling_price) AS mean_selling_price, avg(present_price) AS mean_present_price,
        avg(loss) AS mean_loss
    FROM kept
    GROUP BY GROUPING SETS (
        (model_year), (transmission), (seller_type), (fuel_type), (age), (transmission, age),
        (transmission, age, fuel_type)
    )
)
SELECT * FROM grouped
WHERE list_count([model_year::VARCHAR, transmission, seller_type, fuel_type, age])
    = len(string_split(breakdown, '/'))
