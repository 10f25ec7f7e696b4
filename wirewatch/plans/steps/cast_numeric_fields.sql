SELECT line_id, duration, src_bytes, dst_bytes FROM {{capture_features}}
