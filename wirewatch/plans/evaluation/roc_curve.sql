-- The area is taken from the ranks of the attacks, as in the Mann-Whitney test.
WITH labelled AS (
    SELECT
        label,
        attack_score,
        rank() OVER (ORDER BY attack_score)
            + (count(*) OVER (PARTITION BY attack_score) - 1) / 2 AS mean_rank
    FROM {{predictions}}
    WHERE label IN (0, 1)
), totals AS (
    SELECT
        sum(label) AS attacks,
        sum(1 - label) AS normals,
        (sum(label * mean_rank) - attacks * (attacks + 1) / 2) / nullif(attacks * normals, 0) AS auc
    FROM labelled
)
SELECT
    row_number() OVER from_the_top AS position,
    attack_score AS threshold,
    (sum(sum(label)) OVER from_the_top)::BIGINT AS attacks_blocked,
    (sum(sum(1 - label)) OVER from_the_top)::BIGINT AS normals_blocked,
    attacks_blocked / (SELECT nullif(attacks, 0) FROM totals) AS detection_rate,
    normals_blocked / (SELECT nullif(normals, 0) FROM totals) AS false_alarm_rate,
    (SELECT auc FROM totals) AS auc
FROM labelled
GROUP BY attack_score
WINDOW from_the_top AS (ORDER BY attack_score DESC)
