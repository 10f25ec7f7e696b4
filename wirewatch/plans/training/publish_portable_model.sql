SELECT
    model_name,
    record_id,
    sum(share ORDER BY tree) / count(*) AS attack_probability,
    (attack_probability > 0.5)::DOUBLE AS prediction
FROM {{complete_records}}
JOIN {{forest_leaves}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
GROUP BY model_name, record_id
