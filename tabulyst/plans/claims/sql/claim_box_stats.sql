-- Box-plot figures of the amount per category level.
WITH cells AS (
    SELECT factor, level, total_claim_amount AS amount
    FROM insurance_claims UNPIVOT (
        level FOR factor IN (state_name, coverage, location_code, employment_status, vehicle_class)
    )
    WHERE isfinite(total_claim_amount)
),
boxes AS (
    SELECT factor, level, count(*) AS claims,
        count(*) / sum(count(*)) OVER (PARTITION BY factor) AS share, avg(amount) AS mean,
        quantile_cont(amount, 0.25) AS q1, median(amount) AS median,
        quantile_cont(amount, 0.75) AS q3
    FROM cells GROUP BY factor, level
),
fenced AS (
    SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells JOIN boxes USING (factor, level)
)
SELECT factor, level, claims, share, mean, q1, median, q3,
    min(amount) FILTER (inside) AS whisker_low, max(amount) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
