-- The column whose box-plot fences drop each listing.
WITH listings AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(selling_price) THEN trunc(selling_price * 1000) END AS selling_price,
        CASE WHEN isfinite(present_price) THEN trunc(present_price * 1000) END AS present_price
    )
    FROM used_cars
),
unchecked AS (SELECT *, NULL::VARCHAR AS dropped_by FROM listings),
after_model_year AS (
    SELECT * EXCLUDE (q) REPLACE (
        CASE WHEN model_year BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
            THEN dropped_by ELSE coalesce(dropped_by, 'model_year')
        END AS dropped_by
    )
    FROM unchecked, (
        SELECT quantile_cont(model_year, [0.25, 0.75]) AS q
        FROM unchecked WHERE dropped_by IS NULL
    )
),
after_selling_price AS (
    SELECT * EXCLUDE (q) REPLACE (
        CASE WHEN selling_price BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
            THEN dropped_by ELSE coalesce(dropped_by, 'selling_price')
        END AS dropped_by
    )
    FROM after_model_year, (
        SELECT quantile_cont(selling_price, [0.25, 0.75]) AS q
        FROM after_model_year WHERE dropped_by IS NULL
    )
),
after_present_price AS (
    SELECT * EXCLUDE (q) REPLACE (
        CASE WHEN present_price BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
            THEN dropped_by ELSE coalesce(dropped_by, 'present_price')
        END AS dropped_by
    )
    FROM after_selling_price, (
        SELECT quantile_cont(present_price, [0.25, 0.75]) AS q
        FROM after_selling_price WHERE dropped_by IS NULL
    )
),
after_kms_driven AS (
    SELECT * EXCLUDE (q) REPLACE (
        CASE WHEN kms_driven BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
            THEN dropped_by ELSE coalesce(dropped_by, 'kms_driven')
        END AS dropped_by
    )
    FROM after_present_price, (
        SELECT quantile_cont(kms_driven, [0.25, 0.75]) AS q
        FROM after_present_price WHERE dropped_by IS NULL
    )
)
SELECT listing_id, dropped_by FROM after_kms_driven
