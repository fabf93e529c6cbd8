WITH events AS (
    SELECT DISTINCT id, block, occurred_at FROM (${payload_records})
    WHERE id IS NOT NULL AND block IS NOT NULL AND occurred_at IS NOT NULL
), pauses AS (
    SELECT *, lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at) AS time_before
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (occurred_at > time_before + INTERVAL 24 HOURS)
                  OVER (PARTITION BY block ORDER BY occurred_at) AS burst
    FROM pauses
)
SELECT block, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS total
FROM numbered
GROUP BY block, burst
HAVING count(*) >= 2
