-- The detector's five fields of every message.
SELECT * REPLACE (
    try_cast(duration AS INT) AS duration,
    try_cast(src_bytes AS INT) AS src_bytes,
    try_cast(dst_bytes AS INT) AS dst_bytes,
    try_cast(label AS INT) AS label
)
FROM {{wide_messages}}
