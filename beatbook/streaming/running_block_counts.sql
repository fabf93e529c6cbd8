SELECT block, count(*) AS total
FROM (${payload_records})
WHERE arrest IS NOT false
GROUP BY block
