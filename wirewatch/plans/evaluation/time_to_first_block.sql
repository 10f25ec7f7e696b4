WITH marked AS (
    SELECT *, "timestamp" - lag("timestamp") OVER in_order > INTERVAL 5 MINUTE AS is_apart
    FROM {{predictions}}
    WHERE label = 1 AND sensor_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS burst
    FROM marked
)
SELECT
    sensor_id,
    min("timestamp") AS first_time,
    max("timestamp") AS last_time,
    count(*) AS attacks,
    count(*) FILTER (prediction = 1) AS blocked,
    (epoch_us(min("timestamp") FILTER (prediction = 1)) - epoch_us(first_time)) // 1000
        AS unblocked_ms
FROM numbered
GROUP BY sensor_id, burst
