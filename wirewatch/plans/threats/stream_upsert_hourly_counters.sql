SELECT
    sensor_id,
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS traffic_scanned,
    count(*) FILTER (prediction = 1) AS blocked_threats,
    count(*) FILTER (label = prediction) AS correct,
    max(sent_at) AS last_sent_at
FROM {{scored_messages}}
GROUP BY ALL
