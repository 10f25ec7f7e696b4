WITH verdicts AS (
    SELECT
        sent_at::DATE AS day,
        coalesce(label, -1) AS truth,
        max(prediction) FILTER (model_name = 'current') AS serving,
        max(prediction) FILTER (model_name = 'candidate') AS shadow
    FROM {{judged_messages}}
    GROUP BY message_id, day, truth
)
SELECT
    day,
    count(*) AS scored,
    count(*) FILTER (serving = truth AND shadow = truth) AS both_right,
    count(*) FILTER (serving = truth AND shadow <> truth) AS only_current_right,
    count(*) FILTER (serving <> truth AND shadow = truth) AS only_candidate_right,
    count(*) FILTER (serving <> truth AND shadow <> truth) AS both_wrong,
    count(*) FILTER (serving <> shadow) AS disagreements
FROM verdicts
GROUP BY day
