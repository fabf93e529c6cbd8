WITH records AS (
    SELECT * REPLACE (nullif(trim(primary_type, ' ''"[]'), '') AS primary_type)
    FROM (${csv_records:feed_lines})
), counts AS (${section_counts:records})
SELECT section || 'RT' AS snapshot, key AS label, total
FROM (${ranked_sections:counts})
WHERE place <= 15
UNION ALL
SELECT 'domesticRT', key, total FROM counts WHERE section = 'domestic'
