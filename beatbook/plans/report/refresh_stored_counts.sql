WITH exported AS (${csv_records:incident_lines}), delivered AS (${csv_records:feed_lines})
SELECT section, key,
       sum(previous)::BIGINT AS previous, sum(added)::BIGINT AS added, sum(total)::BIGINT AS total
FROM (
    SELECT *, total AS previous, 0 AS added FROM (${section_counts:exported})
    UNION ALL
    SELECT *, 0, total FROM (${section_counts:delivered})
)
GROUP BY section, key
