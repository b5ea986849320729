-- The readings of well-charged devices, sorted by CO2.
SELECT c02_level, device_name, battery_level, ts_ms
FROM device_readings
WHERE battery_level > 6
ORDER BY c02_level, device_name, ts_ms
