SELECT block, count(*) FILTER (is_stored) AS history_total,
       count(*) FILTER (NOT is_stored) AS live_total, count(*) AS total
FROM (
    SELECT id, block, true AS is_stored FROM (${current_rows}) WHERE arrest IS NOT false
    UNION
    SELECT id, block, false FROM (${payload_records})
    WHERE arrest IS NOT false AND id IS NOT NULL AND id NOT IN (SELECT id FROM incidents)
)
GROUP BY block
