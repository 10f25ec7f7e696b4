SELECT message_id, sent_at, (SELECT max(sent_at) FROM {{messages}}) AS "timestamp"
FROM {{scorable_messages}}
