-- The counts behind the report, over a relation of records.
SELECT 'domestic' AS section, domestic::VARCHAR AS key, count(*) AS total
FROM ${source} WHERE domestic IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'type', primary_type, count(*) FROM ${source} GROUP BY 2
UNION ALL
SELECT 'block', block, count(*) FROM ${source} WHERE arrest IS NOT false GROUP BY 2
UNION ALL
SELECT 'year', year(occurred_at)::VARCHAR, count(*)
FROM ${source} WHERE occurred_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'all', 'all', count(*) FROM ${source} HAVING count(*) > 0
