-- Every complete record with the verdict of the current forest.
SELECT
    record_id, dataset, label_name, label, duration, src_bytes, dst_bytes,
    sum(share ORDER BY tree) AS attack_votes,
    count(*) - attack_votes AS normal_votes,
    attack_votes / count(*) AS attack_probability,
    (attack_votes / count(*) > 0.5)::DOUBLE AS prediction
FROM {{complete_records}}
JOIN {{forest_leaves}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
WHERE model_name = 'current'
GROUP BY ALL
