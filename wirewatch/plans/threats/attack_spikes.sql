WITH hourly AS (
    SELECT sensor_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS blocked
    FROM {{predictions}}
    WHERE prediction = 1 AND sensor_id IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, coalesce(sum(past.blocked), 0) / 24 AS baseline
FROM hourly AS now
LEFT JOIN hourly AS past
    ON past.sensor_id = now.sensor_id
    AND past.hour_start < now.hour_start
    AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR
GROUP BY ALL
HAVING now.blocked >= 5 AND 24 * now.blocked > 10 * coalesce(sum(past.blocked), 0)
