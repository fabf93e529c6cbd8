WITH counts AS (${section_counts:incidents})
SELECT section, place - 1 AS rank, key, total
FROM (${ranked_sections:counts})
WHERE place BETWEEN 2 AND 11
