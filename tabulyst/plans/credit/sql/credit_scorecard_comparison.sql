-- Rates of the rule scores, and their AUC by the rank-sum formula.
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
predicted AS (SELECT *, (score > 0.5)::INT AS flag FROM scored),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model ORDER BY score)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS score_rank,
        rank() OVER (PARTITION BY model ORDER BY flag)
            + (count(*) OVER (PARTITION BY model, flag) - 1) / 2 AS flag_rank
    FROM predicted
)
SELECT model, count(label) AS accounts, coalesce(avg((flag = label)::INT), 0) AS accuracy,
    coalesce(avg(label) FILTER (flag = 1), 0) AS precision,
    coalesce(avg(flag) FILTER (label = 1), 0) AS recall,
    coalesce(2 * sum(flag * label) / nullif(sum(flag + label), 0), 0) AS f1,
    (avg(score_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc,
    (avg(flag_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
        AS label_auc
FROM models LEFT JOIN ranked USING (model)
GROUP BY model
