SELECT line_id, len(fields)::INT AS field_count FROM {{capture_fields}} WHERE len(fields) >= 42
