-- Pairwise complete correlations of the measures.
WITH measures AS (
    SELECT claim_id, column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM insurance_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        monthly_premium_auto, customer_lifetime_value, months_since_last_claim,
        months_since_policy_inception, number_of_policies, number_of_open_complaints, income,
        total_claim_amount
    ))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pairs,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM measures AS a JOIN measures AS b USING (claim_id)
GROUP BY ALL
