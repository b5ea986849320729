-- Confusion matrices of the rule scores above 0.5.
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
grid AS (
    SELECT * FROM models, unnest([0, 1]) AS t(true_label), unnest([0, 1]) AS p(predicted_label)
),
counts AS (
    SELECT grid.*, count(label) AS accounts
    FROM grid LEFT JOIN scored
        ON grid.model = scored.model AND true_label = label AND predicted_label = (score > 0.5)::INT
    GROUP BY ALL
)
SELECT *, accounts / nullif(sum(accounts) OVER (PARTITION BY model, true_label), 0) AS share
FROM counts
