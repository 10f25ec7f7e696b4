SELECT
    day,
    (row_number() OVER (
        PARTITION BY day
        ORDER BY count(*) DESC, protocol_type NULLS LAST, duration, src_bytes, dst_bytes
    ))::INT AS position,
    protocol_type, duration, src_bytes, dst_bytes,
    count(*) AS blocked,
    count(DISTINCT sensor_id) AS sensors,
    count(*) FILTER (label = 0) AS false_alarms,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM {{predictions}}
WHERE prediction = 1
GROUP BY day, protocol_type, duration, src_bytes, dst_bytes
QUALIFY position <= 10
