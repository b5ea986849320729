-- Distinct sensor pads per country name.
SELECT cn, count(DISTINCT device_id) AS sensor_pads
FROM device_readings
WHERE device_name LIKE '%sensor-pad%'
GROUP BY cn
