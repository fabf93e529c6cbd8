WITH records AS (${csv_records:incident_lines}), counts AS (${section_counts:records})
SELECT section, place AS rank, key,
       CASE section
           WHEN 'block' THEN (20000 * total // (SELECT count(*) FROM records) + 1) // 2 / 100
           ELSE total END::DOUBLE AS value
FROM (${ranked_sections:counts})
WHERE place <= 10
UNION ALL
SELECT 'domestic', 1, 'true',
       (20000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 100
FROM records
