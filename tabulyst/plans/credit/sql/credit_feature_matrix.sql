-- One-hot blocks and scaled amounts, as learned from the labelled accounts.
WITH accounts AS (
    SELECT account_id, default_next_month AS label, [
        sex, education, marriage, pay_0, pay_2, pay_3, pay_4, pay_5, pay_6, limit_bal, age,
        bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6, pay_amt1, pay_amt2,
        pay_amt3, pay_amt4, pay_amt5, pay_amt6
    ] AS inputs
    FROM credit_accounts
    WHERE list_count(inputs) = 23
),
cells AS (
    SELECT account_id, label, unnest(range(23)) AS position, unnest(inputs)::DOUBLE AS value
    FROM accounts
),
entries AS (
    SELECT position, CASE WHEN position < 9 THEN value END AS level, min(value) AS low,
        max(value) AS high
    FROM cells WHERE label IS NOT NULL GROUP BY ALL
)
SELECT account_id, label, list(
    CASE WHEN position < 9 THEN (value = level)::DOUBLE
        WHEN low = high THEN 0 ELSE (value - low) / (high - low) END
    ORDER BY position, level
) AS features
FROM cells JOIN entries USING (position)
GROUP BY ALL
