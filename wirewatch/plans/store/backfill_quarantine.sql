WITH numbered AS (
    SELECT
        *,
        {'s': sensor_id, 'd': duration, 'p': protocol_type, 'i': src_bytes, 'o': dst_bytes,
            'l': label} AS kind,
        row_number() OVER (PARTITION BY side, kind ORDER BY "timestamp", attack_score) AS place,
        sum(side) OVER (PARTITION BY kind) AS shortfall
    FROM (
        SELECT *, 1 AS side FROM {{predictions}} WHERE prediction = 1
        UNION ALL
        SELECT *, -1 AS side FROM {{quarantine}}
    )
)
SELECT sensor_id, duration, protocol_type, src_bytes, dst_bytes, label, "timestamp", attack_score
FROM numbered
WHERE side = 1 AND place <= shortfall
