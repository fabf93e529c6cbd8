WITH records AS (${csv_records:incident_lines})
SELECT block, count(*) AS total,
       (20000 * count(*) // (SELECT count(*) FROM records) + 1) // 2 / 100 AS pct
FROM records
WHERE arrest IS NOT false
GROUP BY block
