SELECT
    tree,
    node,
    count(*) FILTER (label = 0) AS live_normals,
    count(*) FILTER (label = 1) AS live_attacks,
    share AS old_share,
    (attack_weight + live_attacks)
        / (normal_weight + live_normals + attack_weight + live_attacks) AS new_share
FROM (SELECT * FROM {{forest_leaves}} WHERE model_name = 'current')
LEFT JOIN {{scorable_messages}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
GROUP BY tree, node, share, normal_weight, attack_weight
