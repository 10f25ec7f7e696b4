WITH active AS (
    SELECT
        {'protocol_type': protocol_type, 'duration': duration, 'src_bytes': src_bytes,
            'dst_bytes': dst_bytes} AS signature,
        date_trunc('hour', "timestamp") AS hour,
        list(sensor_id) AS sightings
    FROM {{quarantine}}
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT sensor_id) >= 3
), marked AS (
    SELECT *, hour - INTERVAL 1 HOUR
        IS DISTINCT FROM lag(hour) OVER (PARTITION BY signature ORDER BY hour) AS begins
    FROM active
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY signature ORDER BY hour) AS campaign FROM marked
)
SELECT
    signature.protocol_type, signature.duration, signature.src_bytes, signature.dst_bytes,
    min(hour) AS first_hour,
    max(hour) AS last_hour,
    len(flatten(list(sightings))) AS connections,
    len(list_distinct(flatten(list(sightings)))) AS sensors
FROM numbered
GROUP BY signature, campaign
