WITH spelled AS (
    SELECT *, json_extract(body, ['duration', 'src_bytes', 'dst_bytes'])::VARCHAR[] AS sent
    FROM {{decoded_messages}}
    WHERE duration IS NULL OR src_bytes IS NULL OR dst_bytes IS NULL
)
SELECT
    message_id,
    sensor_id,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN json_keys(body) = ['status'] AND (body ->> 'status') = 'init' THEN 'control'
        WHEN list_count(sent) < 3 OR list_contains(sent, 'null') THEN 'missing_feature'
        WHEN NOT regexp_full_match(array_to_string(sent, ' '), '-?\d+ -?\d+ -?\d+')
            THEN 'wrong_type'
        ELSE 'oversized'
    END AS reason,
    octet_length(value)::INT AS value_bytes
FROM spelled
