WITH records AS (
    SELECT block, max(total) AS record_total
    FROM (
        SELECT block, count(DISTINCT id) AS total FROM incidents
        WHERE year(occurred_at) < 2018
        GROUP BY block, date_trunc('month', occurred_at)
    )
    GROUP BY block
)
SELECT block, date_trunc('month', occurred_at)::DATE AS month_start, count(DISTINCT id) AS total,
       record_total
FROM (${payload_records})
JOIN records USING (block)
WHERE year(occurred_at) >= 2018
GROUP BY block, month_start, record_total
HAVING count(DISTINCT id) > record_total
