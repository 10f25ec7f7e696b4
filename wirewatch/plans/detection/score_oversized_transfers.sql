SELECT
    message_id, sensor_id, duration, src_bytes, dst_bytes,
    sum(share ORDER BY tree) / count(*) AS attack_probability,
    (sum(share ORDER BY tree) / count(*) > 0.5)::DOUBLE AS prediction
FROM {{wide_messages}}
JOIN {{forest_leaves}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
WHERE model_name = 'current'
    AND (greatest(duration, src_bytes, dst_bytes) > 2147483647
        OR least(duration, src_bytes, dst_bytes) < -2147483648)
GROUP BY ALL
