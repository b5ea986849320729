-- The average day of each client and year, over the whole stream.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
)
SELECT client, year(day)::INT AS year, strftime(ts, '%H:%M:%S') AS time_of_day,
    count(*) AS readings, avg(kw) AS mean_kw
FROM readings
WHERE kw IS NOT NULL AND ts = time_bucket(INTERVAL 15 MINUTE, ts)
GROUP BY ALL
