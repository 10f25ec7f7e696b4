-- The training lines that have a record's width.
SELECT line_id, string_split(line, ',') AS fields
FROM training_lines
WHERE len(string_split(line, ',')) = 43
