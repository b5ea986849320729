-- The two outermost times at both ends of each series.
WITH readings AS (
    SELECT meter_id, client, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
        (ts - INTERVAL 15 MINUTE)::DATE AS day
    FROM load_readings
),
times AS (SELECT client, ts, count(*) AS readings, avg(kw) AS mean_kw FROM readings GROUP BY ALL)
SELECT client, side,
    row_number() OVER (PARTITION BY client, side ORDER BY sign * epoch_us(ts))::INT AS place,
    ts, readings, mean_kw
FROM times, (VALUES ('head', 1), ('tail', -1)) AS sides(side, sign)
QUALIFY place <= 2
