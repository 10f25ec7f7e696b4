SELECT
    line_id, protocol_type, service, flag, label_name,
    try_cast(regexp_extract(COLUMNS('_bytes$'), '^[+-]?\d+$') AS BIGINT),
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('_rate$'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE)],
        lambda rate: isfinite(rate)
    )[1],
    try_cast(regexp_extract(
        COLUMNS(lambda c: NOT regexp_matches(c, '(_id|_type|service|flag|_name|_bytes|_rate)$')),
        '^[+-]?\d+$'
    ) AS INT),
    (label_name IS DISTINCT FROM 'normal')::INT AS label
FROM {{training_texts}}
