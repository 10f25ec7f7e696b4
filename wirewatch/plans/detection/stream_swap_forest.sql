SELECT message_id, model_name, attack_probability, prediction
FROM {{judged_messages}}
WHERE model_name = if(sent_at < TIMESTAMP '2026-03-22', 'current', 'candidate')
