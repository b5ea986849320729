-- Pairwise complete correlations of all columns.
WITH cells AS (
    SELECT * FROM credit_accounts
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
    regr_count(a.value, b.value)::BIGINT AS pairs,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (account_id)
GROUP BY ALL
