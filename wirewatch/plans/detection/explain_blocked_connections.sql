SELECT
    message_id,
    sum(share ORDER BY tree) / count(*) AS attack_probability,
    avg(root_share) AS baseline,
    avg(credit[1]) AS duration_effect,
    avg(credit[2]) AS src_bytes_effect,
    avg(credit[3]) AS dst_bytes_effect
FROM {{scorable_messages}}
JOIN {{forest_leaves}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
WHERE model_name = 'current'
GROUP BY message_id
HAVING attack_probability > 0.5
