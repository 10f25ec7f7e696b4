WITH outcomes AS (
    SELECT line_id, sensor_id, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN len(fields) < 42 THEN 'short'
        WHEN NOT regexp_full_match(
            concat_ws(',', fields[1], fields[5], fields[6]), '( *[+-]?[0-9]+ *(,|$)){3}'
        ) THEN 'bad_number'
        WHEN try_cast(fields[1] AS INT) IS NULL
            OR try_cast(fields[5] AS INT) IS NULL
            OR try_cast(fields[6] AS INT) IS NULL THEN 'oversized'
        ELSE 'accepted'
    END AS outcome
    FROM {{capture_fields}}
)
SELECT
    sensor_id,
    outcome,
    count(*) AS line_count,
    min(line_id) AS first_line_id,
    count(*) / sum(count(*)) OVER (PARTITION BY sensor_id) AS share
FROM outcomes
GROUP BY sensor_id, outcome
