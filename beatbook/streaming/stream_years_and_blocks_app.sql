SELECT 'yearRT' AS snapshot, row_number() OVER (ORDER BY year) AS rank,
       year::VARCHAR AS label, total
FROM (${stream_year_counts})
UNION ALL
SELECT 'blockRT', rank, block, total FROM (${stream_top_blocks})
