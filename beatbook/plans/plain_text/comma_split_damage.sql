WITH readings AS (
    SELECT unnest([3, 4, 6, 9, 10]) AS place, f, string_split(line, ',') AS p
    FROM (${csv_records:incident_lines})
)
SELECT field, count(f) AS total,
       count(*) FILTER (coalesce(f[place], '') <> coalesce(p[place], '')) AS misread,
       100 * misread / nullif(total, 0) AS misread_pct
FROM (VALUES ('occurred_at', 3), ('block', 4), ('primary_type', 6), ('arrest', 9), ('domestic', 10))
    AS fields (field, place)
LEFT JOIN readings USING (place)
GROUP BY field
