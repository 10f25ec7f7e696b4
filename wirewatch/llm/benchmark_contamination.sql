WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, min(item_id), text FROM benchmark GROUP BY text
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT is_item, id,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY is_item, id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles
    WHERE is_item
), contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
