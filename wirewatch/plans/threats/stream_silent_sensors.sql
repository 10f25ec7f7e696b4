WITH signs AS (
    SELECT DISTINCT sensor_id, sent_at FROM {{messages}}
)
SELECT
    sensor_id,
    sent_at AS silent_from,
    coalesce(lead(sent_at) OVER in_order, (SELECT max(sent_at) FROM signs)) AS silent_until,
    lead(sent_at) OVER in_order IS NULL AS ongoing
FROM signs
WHERE sensor_id IS NOT NULL
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY sent_at)
QUALIFY silent_until > silent_from + INTERVAL 6 HOUR
