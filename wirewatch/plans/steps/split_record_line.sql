SELECT line_id, fields FROM {{capture_fields}}
