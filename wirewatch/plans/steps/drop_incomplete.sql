SELECT record_id, duration, protocol_type, src_bytes, dst_bytes, label FROM {{complete_records}}
