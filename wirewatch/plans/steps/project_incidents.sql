SELECT
    protocol_type AS "Protocol",
    src_bytes AS "Source Bytes",
    dst_bytes AS "Dest Bytes",
    prediction AS "Status (1=Blocked)"
FROM stored_predictions
WHERE prediction = 1
