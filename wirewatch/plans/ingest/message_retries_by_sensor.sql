WITH numbered AS (
    SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id, sent_at, value) AS attempt
    FROM traffic_messages
)
SELECT
    sensor_id,
    count(*) AS messages,
    count(*) FILTER (attempt > 1) AS retries,
    max(attempt) AS most_copies,
    retries / messages AS retry_share
FROM numbered
GROUP BY sensor_id
