-- The measures and level indicators most and least correlated with the amount.
WITH measures AS (
    SELECT claim_id, column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM insurance_claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        monthly_premium_auto, customer_lifetime_value, months_since_last_claim,
        months_since_policy_inception, number_of_policies, number_of_open_complaints, income,
        total_claim_amount
    ))
),
categories AS (
    SELECT claim_id, column_name, level
    FROM insurance_claims UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        state_name, response, coverage, education, effective_to_date, employment_status, gender,
        location_code, marital_status, policy_type, policy_name, renew_offer_type,
        sales_channel, vehicle_class, vehicle_size
    ))
),
amounts AS (
    SELECT claim_id, total_claim_amount AS amount
    FROM insurance_claims WHERE isfinite(total_claim_amount)
),
candidates AS (
    SELECT column_name AS feature, corr(value, amount) AS correlation
    FROM measures JOIN amounts USING (claim_id) GROUP BY ALL
    UNION ALL
    SELECT replace(replace(column_name || '_' || wanted, ' ', ''), '-', '_'),
        corr((level IS NOT DISTINCT FROM wanted)::INT, amount)
    FROM categories
        JOIN amounts USING (claim_id)
        JOIN (SELECT DISTINCT column_name, level AS wanted FROM categories) USING (column_name)
    WHERE wanted IS NOT NULL
    GROUP BY column_name, wanted
)
SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY sign * round(correlation, 12), feature)::INT
        AS place,
    feature, correlation
FROM candidates, (VALUES ('top', -1), ('bottom', 1)) AS sides(side, sign)
WHERE isfinite(correlation)
QUALIFY place <= 10
