-- The 2013 and 2014 readings of the clients that were not idle in 2013, summarised.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
)
SELECT client, year(day)::INT AS year, count(*) AS readings, min(ts) AS first_ts,
    max(ts) AS last_ts, avg(kw) AS mean_kw
FROM readings
WHERE year(day) IN (2013, 2014) AND client NOT IN (
    SELECT client FROM readings WHERE year(day) = 2013 GROUP BY client HAVING avg(kw) = 0
)
GROUP BY ALL
