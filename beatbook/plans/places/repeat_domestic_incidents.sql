SELECT id, block, occurred_at, lag(id) OVER timeline AS previous_id,
       (epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER timeline)) // 1000000 AS gap_seconds,
       count(*) OVER (
           PARTITION BY block ORDER BY occurred_at
           RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS prior_30_days
FROM (${current_rows})
WHERE domestic AND block IS NOT NULL AND occurred_at IS NOT NULL
WINDOW timeline AS (PARTITION BY block ORDER BY occurred_at, id)
