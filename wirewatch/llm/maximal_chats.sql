WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, sha256(concat_ws(':', length(role), role, text)) AS digest,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest) AS place,
           count(*) OVER (PARTITION BY conv_id) AS n_turns
    FROM turns
), prefixes AS (
    SELECT conv_id, place = n_turns AS is_whole,
           string_agg(digest) OVER (PARTITION BY conv_id ORDER BY place) AS prefix
    FROM placed
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies
    FROM prefixes
    GROUP BY prefix
    HAVING bool_and(is_whole)
)
SELECT conv_id, ((place - 1) // 1024)::INTEGER AS part, n_turns, n_copies,
       string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                  ORDER BY place) AS text
FROM placed JOIN maximal USING (conv_id)
GROUP BY ALL
