WITH document_words AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
), item_words AS (
    SELECT item_id AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (${shingle_rows:item_words})
), found AS (
    SELECT held.id AS doc_id, wanted.id AS item_id, count(*) / size AS containment
    FROM (${shingle_rows:document_words}) held JOIN wanted USING (shingle)
    GROUP BY held.id, wanted.id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
