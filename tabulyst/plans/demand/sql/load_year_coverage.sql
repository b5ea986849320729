-- Days of data, clients and idle clients per year.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
),
days AS (SELECT year(day) AS year, count(DISTINCT ts) / 96 AS days FROM readings GROUP BY ALL),
means AS (SELECT year(day) AS year, client, avg(kw) AS mean_kw FROM readings GROUP BY ALL)
SELECT year::INT AS year, days, count(*) AS clients, count(*) FILTER (mean_kw = 0) AS idle_clients
FROM days JOIN means USING (year)
GROUP BY ALL
