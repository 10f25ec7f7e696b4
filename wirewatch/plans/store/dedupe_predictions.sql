SELECT
    sensor_id, duration, protocol_type, src_bytes, dst_bytes, label, "timestamp", prediction,
    attack_score, copies
FROM (SELECT *, count(*) AS copies FROM {{predictions}} GROUP BY ALL)
