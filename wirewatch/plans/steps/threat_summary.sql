SELECT
    count(*) AS traffic_scanned,
    count(*) FILTER (prediction = 1) AS blocked_threats,
    CASE max(prediction) WHEN 1 THEN 'attack_detected' WHEN 0 THEN 'secure' ELSE 'waiting' END
        AS status
FROM stored_predictions
