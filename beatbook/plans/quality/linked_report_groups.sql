WITH RECURSIVE reports AS (${current_rows}), links AS (
    SELECT a.id, b.id AS other FROM reports a JOIN reports b USING (case_number)
    WHERE case_number <> '' AND a.id <> b.id
    UNION
    SELECT a.id, b.id FROM reports a JOIN reports b USING (block, occurred_at, iucr)
    WHERE a.id <> b.id
), reached (id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
