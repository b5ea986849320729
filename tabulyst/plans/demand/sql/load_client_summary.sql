-- Count, moments and exact quartiles of demand per client.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
)
SELECT client, count(kw) AS n, count(*) - count(kw) AS missing, avg(kw) AS mean,
    stddev_samp(kw) AS stddev, min(kw) AS minimum, quantile_cont(kw, 0.25) AS q1,
    median(kw) AS median, quantile_cont(kw, 0.75) AS q3, max(kw) AS maximum
FROM readings
GROUP BY client
