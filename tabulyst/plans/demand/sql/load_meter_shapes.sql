-- Each meter's mean demand by time of day, raw and scaled to mean 1.
SELECT meter_id, strftime(ts, '%H:%M:%S') AS time_of_day, avg(kw) AS mean_kw,
    avg(kw) / nullif(avg(avg(kw)) OVER (PARTITION BY meter_id), 0) AS normalized
FROM load_readings
WHERE isfinite(kw)
GROUP BY meter_id, time_of_day
