SELECT
    protocol_type, duration, src_bytes, dst_bytes,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    count(*) AS blocked
FROM {{scored_messages}} AS live
WHERE prediction = 1 AND NOT EXISTS (
    SELECT 1
    FROM quarantine_log AS past
    WHERE past.protocol_type IS NOT DISTINCT FROM live.protocol_type
        AND past.duration = live.duration
        AND past.src_bytes = live.src_bytes
        AND past.dst_bytes = live.dst_bytes
)
GROUP BY ALL
