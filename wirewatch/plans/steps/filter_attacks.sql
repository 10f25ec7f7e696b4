SELECT sensor_id, duration, protocol_type, src_bytes, dst_bytes, label, "timestamp", prediction
FROM {{predictions}}
WHERE prediction = 1
