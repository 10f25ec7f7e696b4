SELECT
    time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(age) AS window_start,
    count(*) AS scored,
    count(*) FILTER (prediction = 1) AS blocked,
    count(*) FILTER (label = prediction) AS correct,
    correct / scored AS accuracy
FROM (SELECT *, unnest([0, 15, 30, 45]) AS age FROM {{predictions}})
GROUP BY window_start
