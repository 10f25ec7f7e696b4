WITH batches AS (
    SELECT
        "timestamp" AS batch_time,
        count(*) AS scored,
        count(*) FILTER (label = prediction) AS correct
    FROM {{predictions}}
    GROUP BY ALL
)
SELECT
    *,
    (sum(scored) OVER (ORDER BY batch_time))::BIGINT AS scored_so_far,
    (sum(correct) OVER (ORDER BY batch_time))::BIGINT AS correct_so_far,
    correct_so_far / scored_so_far AS live_accuracy
FROM batches
