SELECT
    sensor_id, duration, protocol_type, src_bytes, dst_bytes, label, "timestamp", prediction,
    (label IS NOT DISTINCT FROM prediction)::INT AS is_correct
FROM {{predictions}}
