WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (${shingle_rows:split})
), links AS (
    SELECT a.id, b.id AS other, a.size, 2 * count(*) = a.size + b.size AS is_copy
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE id = doc_id), doc_id) AS component_id,
       count(*) FILTER (other <> doc_id AND is_copy) AS n_copies,
       count(*) FILTER (other <> doc_id) AS n_links
FROM documents LEFT JOIN links ON id = doc_id
GROUP BY doc_id
