-- A summary row for each numeric and each text column.
WITH numbers AS (
    SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value
    FROM device_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        device_id, latitude, longitude, temperature, humidity, battery_level, c02_level, ts_ms
    ))
)
SELECT column_name, count(*) AS table_rows, count(value) AS present, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_number, max(value) AS max_number
FROM numbers
GROUP BY ALL
UNION ALL BY NAME
SELECT column_name, count(*) AS table_rows, count(value) AS present, min(value) AS min_text,
    max(value) AS max_text
FROM device_readings UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (device_name, ip, cca2, cca3, cn, temp_scale, lcd)
)
GROUP BY ALL
