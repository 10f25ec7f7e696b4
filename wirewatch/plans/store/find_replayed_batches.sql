WITH kinds AS (
    SELECT "timestamp" AS batch_time, count(*) AS copies
    FROM {{predictions}}
    GROUP BY "timestamp", sensor_id, duration, protocol_type, src_bytes, dst_bytes, label
),
batches AS (
    SELECT
        batch_time,
        list_reduce(list(copies), lambda one, other: gcd(one, other)) AS times_written,
        sum(copies)::BIGINT AS stored_rows
    FROM kinds
    GROUP BY batch_time
    HAVING count(*) > 1
)
SELECT *, stored_rows - stored_rows // times_written AS surplus_rows
FROM batches
WHERE times_written > 1
