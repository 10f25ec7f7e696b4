SELECT DISTINCT ON (sensor_id, sent_at, value)
    sensor_id, sent_at, duration, src_bytes, dst_bytes, attack_probability, prediction
FROM {{scored_messages}}
