-- Distinct devices per display colour.
SELECT lcd, count(DISTINCT device_id) AS devices FROM device_readings GROUP BY lcd
