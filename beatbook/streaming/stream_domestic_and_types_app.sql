SELECT 'domesticRT' AS snapshot, domestic::VARCHAR AS label, total FROM (${stream_domestic_counts})
UNION ALL
SELECT 'typeRT', primary_type, total FROM (${stream_top_types})
