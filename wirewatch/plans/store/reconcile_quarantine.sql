SELECT
    sensor_id, duration, protocol_type, src_bytes, dst_bytes, label,
    count(*) FILTER (side = 1) AS blocked_rows,
    count(*) FILTER (side = -1) AS quarantine_rows,
    sum(side)::BIGINT AS difference
FROM (
    SELECT *, 1 AS side FROM stored_predictions WHERE prediction = 1
    UNION ALL
    SELECT *, -1 AS side FROM quarantine_log
)
GROUP BY ALL
HAVING difference <> 0
