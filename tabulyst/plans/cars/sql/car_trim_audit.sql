-- What enters and leaves each stage of the fixed outlier limits.
WITH listings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(selling_price) THEN trunc(selling_price * 1000) END AS selling_price,
        CASE WHEN isfinite(present_price) THEN trunc(present_price * 1000) END AS present_price
    )
    FROM used_cars
),
checked AS (
    SELECT *, [
        model_year >= 2006, selling_price <= 14000, present_price <= 21000, kms_driven <= 90000
    ] AS passes
    FROM listings
),
stages(stage, column_name) AS (
    VALUES (1, 'model_year'), (2, 'selling_price'), (3, 'present_price'), (4, 'kms_driven')
),
entering AS (
    SELECT stage, column_name, listing_id, passes[stage] AS kept,
        [model_year, selling_price, present_price, kms_driven][stage] AS value
    FROM stages LEFT JOIN checked
        ON len(list_filter(passes[1:stage - 1], lambda passed: passed)) = stage - 1
)
SELECT stage, column_name, count(listing_id) AS rows_in,
    count(listing_id) - count(value) AS missing, count(*) FILTER (NOT kept) AS outliers,
    count(*) FILTER (kept) AS rows_out, min(value) AS minimum, max(value) AS maximum,
    median(value) AS median, avg(value) AS mean
FROM entering
GROUP BY ALL
