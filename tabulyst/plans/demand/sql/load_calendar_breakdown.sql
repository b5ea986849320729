-- The levels of complete meter days by year, season and weekday.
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
days AS (SELECT day, avg(kw) AS level FROM quarters GROUP BY meter_id, day HAVING count(*) = 96)
SELECT year(day)::INT AS year,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(day) % 12 // 3 + 1] AS season,
    dayname(day) AS day_name, count(*) AS meter_days, avg(level) AS mean_level,
    stddev_pop(level) AS std_level
FROM days
GROUP BY ALL
