-- The labelled records that have the model's three features.
SELECT *
FROM {{labelled_records}}
WHERE duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
