-- Counts on a ten-by-ten grid for each pair of sensors.
WITH cells AS (
    SELECT reading, sensor, value::HUGEINT AS value
    FROM (SELECT row_number() OVER () AS reading, * FROM device_readings)
        UNPIVOT (value FOR sensor IN (battery_level, c02_level, humidity, temperature))
),
binned AS MATERIALIZED (
    SELECT reading, sensor, least(9,
        10 * (value - min(value) OVER own) // greatest(max(value) OVER own - min(value) OVER own, 1)
    )::INT AS bin
    FROM cells
    WINDOW own AS (PARTITION BY sensor)
)
SELECT x.sensor AS x_column, y.sensor AS y_column, x.bin AS x_bin, y.bin AS y_bin,
    count(*) AS readings
FROM binned AS x JOIN binned AS y ON x.reading = y.reading AND x.sensor < y.sensor
GROUP BY ALL
