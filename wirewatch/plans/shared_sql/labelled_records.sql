-- The connection records with their binary label.
SELECT *, (label_name IS DISTINCT FROM 'normal')::INT AS label
FROM connection_records
