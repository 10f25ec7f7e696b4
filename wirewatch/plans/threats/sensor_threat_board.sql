WITH calendar AS (
    SELECT sensor_id AS sensor, unnest((
        SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM {{predictions}}
    ))::DATE AS date
    FROM (SELECT DISTINCT sensor_id FROM stored_predictions)
)
SELECT
    sensor AS sensor_id,
    date AS day,
    count(prediction) AS traffic_scanned,
    count(*) FILTER (prediction = 1) AS blocked_threats,
    coalesce(sum(src_bytes::BIGINT + dst_bytes) FILTER (prediction = 1), 0)::BIGINT
        AS blocked_bytes,
    CASE max(prediction) WHEN 1 THEN 'attack_detected' WHEN 0 THEN 'secure' ELSE 'waiting' END
        AS status
FROM calendar
LEFT JOIN {{predictions}} AS stored
    ON stored.sensor_id IS NOT DISTINCT FROM sensor AND stored.day = date
GROUP BY sensor, date
