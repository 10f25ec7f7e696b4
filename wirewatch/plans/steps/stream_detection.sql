SELECT
    count(*) AS predictions,
    count(*) FILTER (prediction = 1) AS quarantined,
    count(*) FILTER (label = prediction) AS correct,
    correct / nullif(predictions, 0) AS live_accuracy
FROM {{scored_messages}}
