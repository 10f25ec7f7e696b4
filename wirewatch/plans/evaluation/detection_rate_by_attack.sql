SELECT
    label_name,
    label,
    count(*) AS records,
    count(*) FILTER (prediction = 1) AS blocked,
    avg(prediction) AS blocked_share,
    (
        SELECT count(*)
        FROM connection_records AS seen
        WHERE seen.dataset = 'train' AND seen.label_name IS NOT DISTINCT FROM tested.label_name
    ) AS training_records
FROM {{scored_records}} AS tested
WHERE dataset = 'test'
GROUP BY label_name, label
