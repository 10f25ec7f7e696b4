SELECT
    day,
    sensor_id,
    count(*) FILTER ("timestamp" >= TIMESTAMP '2026-03-09 12:00') AS kept_rows,
    count(*) FILTER ("timestamp" < TIMESTAMP '2026-03-09 12:00') AS expired_rows,
    count(*) FILTER (prediction = 1) AS blocked_threats,
    count(*) FILTER (label = prediction) AS correct
FROM {{predictions}}
GROUP BY day, sensor_id
