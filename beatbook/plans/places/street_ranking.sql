SELECT nullif(regexp_extract(block, '(?s)^[0-9]+XX (.+)', 1), '') AS street,
       count(*) AS total, count(DISTINCT block) AS blocks,
       (20000 * count(*) // (SELECT count(*) FROM incidents) + 1) // 2 / 100 AS pct,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM incidents
WHERE arrest IS NOT false
GROUP BY street
