-- Every reading of each device whose display was ever red.
SELECT device_id, device_name, cca3, ts_ms, temperature, c02_level, lcd
FROM device_readings
WHERE device_id IN (SELECT device_id FROM device_readings WHERE lcd = 'red')
