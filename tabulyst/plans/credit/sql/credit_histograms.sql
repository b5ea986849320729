-- Fifty-bin histograms of every column.
WITH cells AS (
    SELECT * FROM credit_accounts
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
),
ranges AS (
    SELECT column_name, min(value)::BIGINT AS low, max(value)::BIGINT AS high
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT column_name,
        CASE WHEN low = high THEN 25 ELSE least(49, 50 * (value - low) // (high - low)) END AS bin,
        count(*) AS accounts
    FROM cells JOIN ranges USING (column_name) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, bin::INT AS bin, low - (low = high)::INT / 2 AS lo,
    high + (low = high)::INT / 2 AS hi, coalesce(accounts, 0) AS accounts
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
