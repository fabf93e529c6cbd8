WITH lines AS (${raw_field_projection})
SELECT block_text, count(*) AS total,
       (20000 * count(*) // (SELECT count(*) FROM lines) + 1) // 2 / 100 AS pct
FROM lines
WHERE coalesce(arrest_text, '') NOT LIKE '%false%'
GROUP BY block_text
