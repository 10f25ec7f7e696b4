WITH shapes AS (
    SELECT added_feature, count(*) AS size, least(sum(label), sum(1 - label)) AS minority
    FROM (
        SELECT
            *,
            unnest([NULL, 'protocol_type', 'service', 'flag']) AS added_feature,
            unnest([NULL, protocol_type, service, flag]) AS added_value
        FROM {{complete_records}}
        WHERE dataset = 'train'
    )
    GROUP BY added_feature, added_value, duration, src_bytes, dst_bytes
)
SELECT
    added_feature,
    sum(size)::BIGINT AS records,
    count(*) AS shapes,
    count(*) FILTER (minority > 0) AS conflicting_shapes,
    sum(minority)::BIGINT AS unavoidable_errors,
    sum(size - minority) / sum(size) AS best_accuracy
FROM shapes
GROUP BY added_feature
