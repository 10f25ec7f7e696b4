SELECT
    message_id, sensor_id, duration, src_bytes, dst_bytes, label, attack_probability, prediction,
    prediction::BIGINT AS quarantine_copies
FROM {{scored_messages}}
