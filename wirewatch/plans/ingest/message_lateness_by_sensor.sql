WITH lateness AS (
    SELECT
        sensor_id,
        epoch_us(max(sent_at) OVER (PARTITION BY topic_partition ORDER BY topic_offset))
            - epoch_us(sent_at) AS micros
    FROM traffic_messages
)
SELECT
    sensor_id,
    count(*) AS messages,
    count(*) FILTER (micros > 60e6) AS over_minute,
    count(*) FILTER (micros > 3600e6) AS over_hour,
    max(micros) // 1000 AS max_lateness_ms
FROM lateness
GROUP BY sensor_id
