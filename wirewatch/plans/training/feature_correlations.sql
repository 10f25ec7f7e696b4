WITH variables AS (
    SELECT record_id, feature, amount FROM {{numeric_values}} WHERE dataset = 'train'
    UNION ALL
    SELECT record_id, 'label', label FROM {{labelled_records}} WHERE dataset = 'train'
    UNION ALL
    -- A record without any value makes every pair appear, even if there are no others.
    SELECT NULL, replace(column_name, 'label_name', 'label'), NULL
    FROM {{record_layout}}
    WHERE column_name NOT IN ('protocol_type', 'service', 'flag', 'difficulty')
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.amount + b.amount) AS pairs,
    nullif(corr(a.amount, b.amount), 'NaN') AS correlation
FROM variables AS a
JOIN variables AS b ON a.record_id IS NOT DISTINCT FROM b.record_id AND a.feature < b.feature
GROUP BY ALL
