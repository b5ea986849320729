-- Outcomes and rates of the rule scores at five thresholds.
WITH models AS (SELECT unnest(['utilisation', 'late_share', 'late_now']) AS model),
accounts AS (
    SELECT *, [pay_0, pay_2, pay_3, pay_4, pay_5, pay_6] AS statuses FROM credit_accounts
),
scored AS (
    SELECT model, default_next_month AS label,
        CASE model
            WHEN 'utilisation' THEN bill_amt1 / limit_bal
            WHEN 'late_share' THEN len(list_filter(statuses, lambda status: status > 0)) / 6
            ELSE (pay_0 > 0)::DOUBLE
        END AS score
    FROM accounts, models
    WHERE default_next_month IN (0, 1) AND limit_bal > 0 AND bill_amt1 IS NOT NULL
        AND list_count(statuses) = 6
),
outcomes AS (
    SELECT model, threshold_percent,
        count(*) FILTER (score > threshold_percent / 100 AND label = 1) AS tp,
        count(*) FILTER (score > threshold_percent / 100 AND label = 0) AS fp,
        count(*) FILTER (score <= threshold_percent / 100 AND label = 1) AS fn,
        count(*) FILTER (score <= threshold_percent / 100 AND label = 0) AS tn
    FROM (SELECT model, unnest([10, 30, 50, 70, 90]) AS threshold_percent FROM models)
        LEFT JOIN scored USING (model)
    GROUP BY ALL
)
SELECT *, (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
    tp / greatest(tp + fn, 1) AS recall, tp / greatest(tp + fp, 1) AS precision,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM outcomes
