SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM incidents) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT * FROM incidents
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, line, f) FROM (${csv_records:feed_lines})
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, line_id DESC NULLS FIRST) = 1
