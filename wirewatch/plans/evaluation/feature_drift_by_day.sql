-- Every day gets its own copy of the baseline, and both distributions are compared at every value.
WITH live AS (
    SELECT sent_at::DATE AS day, duration, src_bytes, dst_bytes FROM {{scorable_messages}}
), samples AS (
    SELECT *, true AS is_live FROM live
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT day) FROM live)), duration, src_bytes, dst_bytes, false
    FROM {{complete_records}}
    WHERE dataset = 'train'
), shares AS (
    SELECT
        day,
        feature,
        count(*) FILTER (NOT is_live) OVER whole AS training_rows,
        count(*) FILTER (is_live) OVER whole AS live_rows,
        count(*) FILTER (NOT is_live) OVER up_to / nullif(training_rows, 0) AS training_share,
        count(*) FILTER (is_live) OVER up_to / live_rows AS live_share
    FROM (UNPIVOT samples ON duration, src_bytes, dst_bytes INTO NAME feature VALUE amount)
    WINDOW
        whole AS (PARTITION BY day, feature),
        up_to AS (PARTITION BY day, feature ORDER BY amount)
)
SELECT day, feature, training_rows, live_rows, max(abs(training_share - live_share)) AS drift
FROM shares
GROUP BY ALL
