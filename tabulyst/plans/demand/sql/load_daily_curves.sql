-- The 96 quarter-hour means of each meter and day.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
),
quarters AS (
    SELECT meter_id, day, ts, avg(kw) AS kw FROM readings
    WHERE kw IS NOT NULL AND ts = time_bucket(INTERVAL 15 MINUTE, ts)
    GROUP BY ALL
),
grid AS (
    SELECT meter_id, day, day + range * INTERVAL 15 MINUTE AS ts
    FROM (SELECT DISTINCT meter_id, day FROM quarters), range(1, 97)
)
SELECT meter_id, day, list(kw ORDER BY ts) AS curve, count(kw)::INT AS filled, avg(kw) AS mean_kw,
    stddev_pop(kw) AS std_kw
FROM grid LEFT JOIN quarters USING (meter_id, day, ts)
GROUP BY ALL
