SELECT record_id, [duration, src_bytes, dst_bytes]::DOUBLE[] AS features FROM {{complete_records}}
