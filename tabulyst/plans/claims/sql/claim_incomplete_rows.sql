-- The claims with a missing category or measure.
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
)
SELECT * FROM insurance_claims
WHERE claim_id IN (SELECT claim_id FROM measures WHERE value IS NULL)
    OR claim_id IN (SELECT claim_id FROM categories WHERE level IS NULL)
