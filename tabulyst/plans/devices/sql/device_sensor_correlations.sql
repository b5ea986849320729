-- Correlations of CO2 and battery level with every numeric column.
WITH targets AS (
    SELECT *, unnest(['c02_level', 'battery_level']) AS target,
        unnest([c02_level, battery_level]) AS y
    FROM device_readings
),
cells AS (
    SELECT target, feature, y, CASE WHEN isfinite(x) THEN x END AS x
    FROM targets UNPIVOT INCLUDE NULLS (x FOR feature IN (
        device_id, latitude, longitude, temperature, humidity, battery_level, c02_level, ts_ms
    ))
)
SELECT target, feature, count(x + y) AS pairs, nullif(corr(x, y), 'NaN') AS correlation
FROM cells
GROUP BY ALL
