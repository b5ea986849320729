-- The latest reading of each device.
SELECT device_id, ts_ms, cca3, lcd, battery_level, c02_level,
    battery_level IS NOT DISTINCT FROM 0 AS needs_battery
FROM device_readings
WHERE device_id IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY ts_ms DESC, c02_level DESC NULLS LAST, battery_level DESC NULLS LAST,
        lcd DESC NULLS LAST, cca3 DESC NULLS LAST
) = 1
