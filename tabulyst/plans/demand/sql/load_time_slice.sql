-- The readings of the first two days of 2012.
SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw
FROM load_readings
WHERE ts BETWEEN TIMESTAMP '2012-01-01 00:15:00' AND TIMESTAMP '2012-01-03 00:00:00'
