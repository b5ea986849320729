-- The median amount per level of each category.
SELECT factor, level, median(total_claim_amount) FILTER (isfinite(total_claim_amount)) AS median
FROM insurance_claims UNPIVOT (level FOR factor IN (
    state_name, response, coverage, education, effective_to_date, employment_status, gender,
    location_code, marital_status, policy_type, policy_name, renew_offer_type, sales_channel,
    vehicle_class, vehicle_size
))
GROUP BY ALL
