-- Count, moments and exact quartiles of each measure.
WITH measures AS (
    SELECT claim_id, column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM insurance_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        monthly_premium_auto, customer_lifetime_value, months_since_last_claim,
        months_since_policy_inception, number_of_policies, number_of_open_complaints, income,
        total_claim_amount
    ))
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM measures
GROUP BY ALL
