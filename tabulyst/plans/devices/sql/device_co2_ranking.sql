-- The high-CO2 readings with their global position.
SELECT row_number() OVER (ORDER BY c02_level DESC, cca3 NULLS LAST, device_id NULLS LAST) - 1
        AS position,
    cca3, device_id, c02_level
FROM device_readings
WHERE c02_level > 1400
