WITH sensors AS (
    SELECT
        sensor_id,
        count(*) AS normals,
        count(*) FILTER (prediction = 1) AS false_alarms,
        avg(prediction) AS false_alarm_rate,
        sum(sum(prediction)) OVER () / sum(count(*)) OVER () AS common_rate
    FROM stored_predictions
    WHERE label = 0 AND sensor_id IS NOT NULL
    GROUP BY sensor_id
)
SELECT
    *,
    (2 * false_alarms + 9 - 3 * sqrt(9 + 4 * false_alarms * (1 - false_alarm_rate)))
        / (2 * (normals + 9)) AS lowest_likely_rate,
    lowest_likely_rate > common_rate AS noisy
FROM sensors
