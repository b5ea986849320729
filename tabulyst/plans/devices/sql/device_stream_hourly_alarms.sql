-- Distinct messages per hour and country, over the whole stream.
SELECT ts_ms - (ts_ms % 3600000 + 3600000) % 3600000 AS hour_ms, cca3, count(*) AS readings,
    count(*) FILTER (c02_level > 1400) AS high_co2, count(*) FILTER (lcd = 'red') AS red,
    max(c02_level) AS max_co2
FROM (SELECT DISTINCT * FROM device_readings WHERE device_id IS NOT NULL AND ts_ms IS NOT NULL)
GROUP BY ALL
