-- Each meter's usable readings, averaged per time and cut into runs of 96 by position.
WITH numbered AS (
    SELECT meter_id, ts, avg(kw) AS kw,
        (row_number() OVER (PARTITION BY meter_id ORDER BY ts) - 1) // 96 AS chunk
    FROM load_readings WHERE isfinite(kw) GROUP BY meter_id, ts
)
SELECT meter_id, chunk, min(ts) AS first_ts, list(kw ORDER BY ts) AS "values"
FROM numbered GROUP BY meter_id, chunk
