-- The stored predictions on the UTC clock, with their day and attack score.
SELECT
    * REPLACE ("timestamp" AT TIME ZONE 'UTC' AS "timestamp"),
    ("timestamp" AT TIME ZONE 'UTC')::DATE AS day,
    probability."values"[2] AS attack_score
FROM stored_predictions
