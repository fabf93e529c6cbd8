-- The records of a table of lines: the line's columns, its field texts "f" and the typed fields.
SELECT *, ${typed_fields}
FROM (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
             THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)
    ] AS f
    FROM ${source}
    WHERE NOT starts_with(line, 'BR') AND trim(line, ' ') <> ''
)
