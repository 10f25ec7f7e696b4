WITH cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS text
    FROM {{training_fields}}
), fits AS (
    SELECT
        position,
        bool_and(regexp_full_match(text, '[+-]?[0-9]+')) AS digits,
        bool_and(try_cast(text AS INT) IS NOT NULL) AS narrow,
        bool_and(try_cast(text AS BIGINT) IS NOT NULL) AS wide,
        bool_and(regexp_full_match(text, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS number
    FROM cells
    WHERE text <> ''
    GROUP BY position
)
SELECT
    layout.position,
    column_name,
    (SELECT count(*) FROM cells WHERE position = layout.position AND text = '') AS null_count,
    CASE
        WHEN digits AND narrow THEN 'int'
        WHEN digits AND wide THEN 'bigint'
        WHEN number THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM {{record_layout}} AS layout
LEFT JOIN fits USING (position)
