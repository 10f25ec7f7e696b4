SELECT
    message_id, duration, protocol_type, src_bytes, dst_bytes, label, attack_probability, prediction
FROM {{scored_messages}}
