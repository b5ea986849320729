-- The average day of each active client, raw and scaled to mean 1.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
),
usable AS (
    SELECT *, strftime(ts, '%H:%M:%S') AS time_of_day FROM readings
    WHERE year(day) IN (2013, 2014) AND kw IS NOT NULL AND ts = time_bucket(INTERVAL 15 MINUTE, ts)
),
active AS (
    SELECT client FROM usable GROUP BY client
    HAVING avg(kw) FILTER (year(day) = 2013) IS DISTINCT FROM 0
),
grid AS (
    SELECT client, (TIME '00:00:00' + range * INTERVAL 15 MINUTE)::VARCHAR AS time_of_day
    FROM active, range(96)
)
SELECT client, time_of_day, count(kw) AS readings, avg(kw) AS mean_kw,
    avg(kw) / nullif(avg(avg(kw)) OVER (PARTITION BY client), 0) AS normalized
FROM grid LEFT JOIN usable USING (client, time_of_day)
GROUP BY client, time_of_day
