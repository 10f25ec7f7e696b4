SELECT
    message_id, duration, protocol_type, src_bytes, dst_bytes, label,
    duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL AS scorable
FROM {{decoded_messages}}
