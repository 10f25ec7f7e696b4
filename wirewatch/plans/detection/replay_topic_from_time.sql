WITH starts AS (
    SELECT topic_partition, min(topic_offset) AS first_offset
    FROM {{messages}}
    WHERE sent_at >= TIMESTAMP '2026-03-23'
    GROUP BY topic_partition
)
SELECT
    message_id, topic_partition, topic_offset, sent_at, duration, src_bytes, dst_bytes,
    attack_probability
FROM {{scored_messages}}
JOIN starts USING (topic_partition)
WHERE topic_offset >= first_offset AND prediction = 1
