-- Both rules are tried on every shape.
SELECT
    protocol_type, duration, src_bytes, dst_bytes,
    if(rule = 1, 'block', 'allow') AS action,
    count(*) AS connections,
    count(*) FILTER (label = rule AND label <> prediction) AS fixed,
    count(*) FILTER (label <> rule AND label = prediction) AS broken
FROM (SELECT *, unnest([0, 1]) AS rule FROM stored_predictions WHERE label IN (0, 1))
GROUP BY protocol_type, duration, src_bytes, dst_bytes, rule
HAVING 100 * count(*) FILTER (label = rule) >= 90 * connections AND fixed - broken >= 3
