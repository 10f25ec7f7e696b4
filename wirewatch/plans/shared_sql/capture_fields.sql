-- Each captured line, stripped and split.
SELECT line_id, sensor_id, string_split(trim(line, E' \t\n\f\r' || chr(11)), ',') AS fields
FROM capture_lines
