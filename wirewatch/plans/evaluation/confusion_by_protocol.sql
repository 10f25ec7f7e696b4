SELECT
    grouping(protocol_type) = 1 AS is_total,
    protocol_type,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
    count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS unlabelled,
    (true_positives + true_negatives) / nullif(count(*), 0) AS accuracy,
    true_positives / nullif(true_positives + false_positives, 0) AS attack_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS attack_recall,
    false_positives / nullif(false_positives + true_negatives, 0) AS false_alarm_rate,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM stored_predictions
GROUP BY ROLLUP (protocol_type)
