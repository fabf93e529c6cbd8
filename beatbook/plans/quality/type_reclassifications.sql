SELECT from_type, to_type, count(*) AS changes, count(DISTINCT id) AS incident_count,
       avg(epoch_us(updated_at) - epoch_us(updated_before)) / 86400e6 AS mean_days
FROM (
    SELECT id, updated_at, primary_type AS to_type,
           lag(primary_type) OVER versions AS from_type,
           lag(updated_at) OVER versions AS updated_before
    FROM (SELECT DISTINCT * FROM incidents)
    WINDOW versions AS (PARTITION BY id ORDER BY updated_at)
)
WHERE updated_before IS NOT NULL AND from_type IS DISTINCT FROM to_type
GROUP BY from_type, to_type
