-- Countries ranked by distinct devices under four conditions.
WITH matches AS (
    SELECT cca3, device_id, unnest(['all', 'red', 'flat_battery', 'mac']) AS ranking,
        unnest([true, lcd = 'red', battery_level = 0, contains(device_name, 'device-mac')]) AS met
    FROM device_readings
    WHERE device_id IS NOT NULL
),
counts AS (
    SELECT ranking, cca3, count(DISTINCT device_id) AS devices FROM matches WHERE met GROUP BY ALL
)
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY devices DESC, cca3 NULLS LAST)::INT AS place,
    cca3, devices
FROM counts
QUALIFY place <= CASE ranking WHEN 'mac' THEN 5 ELSE 100 END
