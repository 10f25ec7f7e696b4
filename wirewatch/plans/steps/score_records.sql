SELECT
    message_id,
    [duration, src_bytes, dst_bytes]::DOUBLE[] AS features,
    [normal_votes, attack_votes] AS raw_prediction,
    [1 - attack_probability, attack_probability] AS probability,
    prediction
FROM {{scored_messages}}
