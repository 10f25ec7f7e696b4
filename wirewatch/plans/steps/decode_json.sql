SELECT message_id, duration, protocol_type, src_bytes, dst_bytes, label FROM {{decoded_messages}}
