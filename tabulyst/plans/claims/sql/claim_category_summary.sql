-- Count, distinct count and most frequent value of each text column.
WITH categories AS (
    SELECT claim_id, column_name, level
    FROM insurance_claims UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        customer_code, state_name, response, coverage, education, effective_to_date,
        employment_status, gender, location_code, marital_status, policy_type, policy_name,
        renew_offer_type, sales_channel, vehicle_class, vehicle_size
    ))
),
counts AS (SELECT column_name, level, count(level) AS claims FROM categories GROUP BY ALL)
SELECT column_name, sum(claims)::BIGINT AS present, count(level) AS levels,
    first(level ORDER BY claims DESC, level) AS top_level, max(claims) AS top_count
FROM counts
GROUP BY ALL
