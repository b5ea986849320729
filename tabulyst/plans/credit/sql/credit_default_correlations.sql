-- The features ranked by their correlation with default.
WITH cells AS (
    SELECT * FROM credit_accounts
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
),
correlations AS (
    SELECT column_name AS feature, regr_count(value, default_next_month)::BIGINT AS pairs,
        nullif(corr(value, default_next_month), 'NaN') AS correlation
    FROM cells JOIN credit_accounts USING (account_id)
    WHERE column_name <> 'default_next_month'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY correlation DESC, feature)::INT AS place, * FROM correlations
