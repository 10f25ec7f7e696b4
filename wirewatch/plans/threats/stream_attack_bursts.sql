WITH marked AS (
    SELECT *, "timestamp" - INTERVAL 5 MINUTE
        > lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS begins
    FROM {{quarantine}}
    WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS burst
    FROM marked
)
SELECT
    sensor_id,
    min("timestamp") AS first_time,
    max("timestamp") AS last_time,
    count(*) AS connections,
    sum(src_bytes::BIGINT + dst_bytes)::BIGINT AS total_bytes,
    max(attack_score) AS peak_score
FROM numbered
GROUP BY sensor_id, burst
