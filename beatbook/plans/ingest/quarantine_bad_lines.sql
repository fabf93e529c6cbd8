SELECT * FROM (
    SELECT line_id,
           unnest(CASE WHEN len(f) < 10 THEN ['too_few_fields'] ELSE [
               CASE WHEN id IS NULL THEN 'bad_id' END,
               CASE WHEN f[3] <> '' AND occurred_at IS NULL THEN 'bad_date' END,
               CASE WHEN f[9] <> '' AND arrest IS NULL THEN 'bad_arrest' END,
               CASE WHEN f[10] <> '' AND domestic IS NULL THEN 'bad_domestic' END
           ] END) AS problem,
           file_name, line
    FROM (${csv_records:incident_lines})
)
WHERE problem IS NOT NULL
