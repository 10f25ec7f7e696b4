SELECT
    (row_number() OVER (
        ORDER BY "timestamp" DESC, src_bytes DESC, dst_bytes DESC, protocol_type NULLS LAST
    ))::INT AS position,
    "timestamp", protocol_type, src_bytes, dst_bytes, prediction
FROM {{predictions}}
WHERE prediction = 1
QUALIFY position <= 10
