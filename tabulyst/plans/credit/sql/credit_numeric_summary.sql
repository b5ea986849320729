-- Count, moments and exact quartiles of every column.
WITH cells AS (
    SELECT * FROM credit_accounts
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value)::DOUBLE AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value)::DOUBLE AS maximum
FROM cells
GROUP BY ALL
