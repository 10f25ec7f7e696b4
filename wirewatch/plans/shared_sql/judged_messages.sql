-- Every scorable message with the verdict of each saved forest.
SELECT
    message.* EXCLUDE (body),
    model_name,
    sum(share ORDER BY tree) AS attack_votes,
    count(*) - attack_votes AS normal_votes,
    attack_votes / count(*) AS attack_probability,
    (attack_votes / count(*) > 0.5)::DOUBLE AS prediction
FROM {{scorable_messages}} AS message
JOIN {{forest_leaves}}
    ON duration > low[1] AND duration <= high[1]
    AND src_bytes > low[2] AND src_bytes <= high[2]
    AND dst_bytes > low[3] AND dst_bytes <= high[3]
GROUP BY ALL
