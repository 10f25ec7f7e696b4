SELECT
    record_id, label, [duration, src_bytes, dst_bytes]::DOUBLE[] AS features,
    normal_votes, attack_votes, attack_probability, prediction
FROM {{scored_records}}
