-- The captured lines that fill a message, with the model's three features as integers.
SELECT line_id, fields, numbers[1] AS duration, numbers[2] AS src_bytes, numbers[3] AS dst_bytes
FROM (
    SELECT *, list_transform(
        [fields[1], fields[5], fields[6]],
        lambda text: try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    ) AS numbers
    FROM {{capture_fields}}
    WHERE len(fields) >= 42
)
