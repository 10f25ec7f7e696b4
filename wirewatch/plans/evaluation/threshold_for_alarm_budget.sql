WITH counted AS (
    SELECT
        sensor_id, label, attack_score,
        count(*) FILTER (label = 0) OVER sensor AS normals,
        count(*) FILTER (label = 1) OVER sensor AS attacks,
        count(*) FILTER (label = 0) OVER higher AS normals_blocked,
        count(*) FILTER (label = 1) OVER higher AS attacks_blocked,
        unnest([1, 5, 10]) AS budget_percent
    FROM {{predictions}}
    WHERE label IN (0, 1) AND sensor_id IS NOT NULL
    WINDOW
        sensor AS (PARTITION BY sensor_id),
        higher AS (
            PARTITION BY sensor_id ORDER BY attack_score DESC
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        )
)
SELECT
    sensor_id, budget_percent, attack_score AS threshold,
    normals, attacks, normals_blocked, attacks_blocked
FROM counted
WHERE label = 0 AND 100 * normals_blocked <= budget_percent * normals
QUALIFY row_number() OVER (PARTITION BY sensor_id, budget_percent ORDER BY attack_score) = 1
