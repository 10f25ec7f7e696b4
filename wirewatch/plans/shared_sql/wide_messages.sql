-- The detector's five fields of every message, with integers of up to 64 bits.
SELECT
    * EXCLUDE (numbers),
    numbers[1] AS duration,
    body ->> 'protocol_type' AS protocol_type,
    numbers[2] AS src_bytes,
    numbers[3] AS dst_bytes,
    numbers[4] AS label
FROM (
    SELECT *, list_transform(
        json_extract(body, ['duration', 'src_bytes', 'dst_bytes', 'label']),
        lambda sent: try_cast(regexp_extract(sent::VARCHAR, '^-?[0-9]+$') AS BIGINT)
    ) AS numbers
    FROM {{messages}}
)
