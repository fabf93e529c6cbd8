SELECT 'domestic' AS section, token AS key, total::DOUBLE AS value
FROM (${raw_boolean_token_counts})
UNION ALL
SELECT 'type', type_text, count(*) FROM (${raw_field_projection}) GROUP BY type_text
UNION ALL
SELECT 'block', block_text, pct FROM (${raw_not_false_block_share})
UNION ALL
SELECT 'year', year_text, total FROM (${raw_year_slice_counts})
