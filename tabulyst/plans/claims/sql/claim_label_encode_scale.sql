-- Sorted codes of three categories, and premium and income scaled to their ranges.
WITH claims AS (
    SELECT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income),
        CASE WHEN isfinite(monthly_premium_auto) THEN monthly_premium_auto END AS premium
    FROM insurance_claims
)
SELECT claim_id,
    CASE WHEN location_code IS NOT NULL
        THEN dense_rank() OVER (ORDER BY location_code) - 1 END::INT AS location_index,
    CASE WHEN employment_status IS NOT NULL
        THEN dense_rank() OVER (ORDER BY employment_status) - 1 END::INT AS employment_index,
    CASE WHEN vehicle_class IS NOT NULL
        THEN dense_rank() OVER (ORDER BY vehicle_class) - 1 END::INT AS vehicle_index,
    (premium - min(premium) OVER ())
        / coalesce(nullif(max(premium) OVER () - min(premium) OVER (), 0), 1) AS premium_scaled,
    (income - min(income) OVER ())
        / coalesce(nullif(max(income) OVER () - min(income) OVER (), 0), 1) AS income_scaled
FROM claims
