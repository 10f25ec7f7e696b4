SELECT
    least(floor(attack_score * 10), 9)::INT AS bin,
    count(*) AS connections,
    avg(attack_score) AS mean_score,
    avg(label) AS attack_rate,
    avg(pow(attack_score - label, 2)) AS brier
FROM {{predictions}}
WHERE label IN (0, 1)
GROUP BY bin
