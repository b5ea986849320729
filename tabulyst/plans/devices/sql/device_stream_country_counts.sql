-- Readings and distinct devices per country, over the whole stream.
SELECT cca3, count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(DISTINCT device_id) FILTER (lcd = 'red') AS red_devices,
    count(DISTINCT device_id) FILTER (battery_level = 0) AS flat_battery_devices
FROM device_readings
GROUP BY cca3
