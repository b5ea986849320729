-- A point of the ROC and precision-recall curves per rule score value.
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
points AS (
    SELECT model, score AS threshold, (sum(sum(label)) OVER downward)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER downward)::BIGINT AS fp
    FROM scored
    GROUP BY model, score
    WINDOW downward AS (PARTITION BY model ORDER BY score DESC)
)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr, tp / (tp + fp) AS precision,
    row_number() OVER (PARTITION BY model ORDER BY abs(threshold), threshold) = 1 AS nearest_zero
FROM points
