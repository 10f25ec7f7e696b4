WITH verdicts AS (
    SELECT duration, src_bytes, dst_bytes, (sum(share ORDER BY tree) / count(*) > 0.5)::INT AS fresh
    FROM (SELECT DISTINCT duration, src_bytes, dst_bytes FROM stored_predictions)
    JOIN {{forest_leaves}}
        ON duration > low[1] AND duration <= high[1]
        AND src_bytes > low[2] AND src_bytes <= high[2]
        AND dst_bytes > low[3] AND dst_bytes <= high[3]
    WHERE model_name = 'current'
    GROUP BY ALL
)
SELECT
    day,
    sensor_id,
    count(*) AS scanned,
    count(*) FILTER (prediction < fresh) AS newly_blocked,
    count(*) FILTER (prediction > fresh) AS released,
    count(*) FILTER (label = prediction) AS correct_before,
    count(*) FILTER (label = fresh) AS correct_after
FROM {{predictions}}
JOIN verdicts USING (duration, src_bytes, dst_bytes)
GROUP BY day, sensor_id
