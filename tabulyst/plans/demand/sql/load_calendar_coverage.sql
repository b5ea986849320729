-- Meters and demand on every day of 2013 and 2014.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
),
calendar AS (SELECT DATE '2013-01-01' + range::INT AS day FROM range(730))
SELECT day, lower(strftime(day, '%a-%Y-%m-%d')) AS day_label, dayname(day) AS day_name,
    monthname(day) AS month_name, year(day)::INT AS year,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month(day) % 12 // 3 + 1] AS season,
    count(DISTINCT meter_id) FILTER (kw IS NOT NULL) AS meters, count(kw) AS readings,
    avg(kw) AS mean_kw
FROM calendar LEFT JOIN readings USING (day)
GROUP BY day
