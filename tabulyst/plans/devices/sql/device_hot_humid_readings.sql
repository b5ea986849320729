-- The readings that are both hot and humid.
SELECT device_id, device_name, cca3, temperature, humidity, ts_ms
FROM device_readings
WHERE temperature > 30 AND humidity > 70
