SELECT
    count(*) AS scored,
    count(*) FILTER (label = prediction) AS correct,
    correct / nullif(scored, 0) AS live_accuracy
FROM {{scored_messages}}
