WITH entries AS (
    SELECT try(line::JSON) AS entry
    FROM (
        SELECT unnest(string_split(try(decode(content)), E'\n')) AS line
        FROM store_objects
        WHERE starts_with(object_name, 'predictions/_spark_metadata/')
    )
), logged AS (
    SELECT
        regexp_replace(entry ->> 'path', '^\w+://[^/]*/', '') AS object_name,
        max((entry ->> 'size')::BIGINT) AS logged_bytes
    FROM entries
    WHERE (entry ->> 'action') = 'add'
    GROUP BY ALL
), stored AS (
    SELECT object_name, octet_length(content) AS stored_bytes FROM store_objects
)
SELECT
    object_name,
    CASE
        WHEN logged.object_name IS NULL AND object_name LIKE 'predictions/%.parquet'
            THEN 'uncommitted'
        WHEN stored.object_name IS NULL THEN 'missing'
        WHEN stored_bytes <> logged_bytes THEN 'size_differs'
    END AS problem,
    logged_bytes,
    stored_bytes
FROM logged
FULL JOIN stored USING (object_name)
WHERE problem IS NOT NULL
