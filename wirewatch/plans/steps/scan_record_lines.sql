SELECT line_id, sensor_id, line FROM capture_lines
