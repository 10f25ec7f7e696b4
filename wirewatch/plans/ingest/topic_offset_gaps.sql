SELECT
    topic_partition,
    lag(topic_offset) OVER in_order + 1 AS first_lost,
    topic_offset - 1 AS last_lost,
    topic_offset - lag(topic_offset) OVER in_order - 1 AS lost,
    lag(sent_at) OVER in_order AS sent_before,
    sent_at AS sent_after
FROM {{messages}}
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset, sent_at)
QUALIFY lost > 0
