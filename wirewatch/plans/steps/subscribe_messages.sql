SELECT message_id, topic_partition, topic_offset, sent_at, octet_length(value)::INT AS value_bytes
FROM {{messages}}
