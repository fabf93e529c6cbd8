WITH running AS (
    SELECT DISTINCT
           time_bucket(INTERVAL 4 SECONDS, sent_at) + INTERVAL 4 SECONDS AS tick_end,
           count(*) FILTER (flag) OVER (ORDER BY tick_end) AS true_total,
           count(*) FILTER (NOT flag) OVER (ORDER BY tick_end) AS false_total
    FROM (${unwrapped_messages})
    WHERE topic = 'crime2k18' AND flag IS NOT NULL
)
SELECT *, (20000 * true_total // (true_total + false_total) + 1) // 2 / 100 AS domestic_pct
FROM running
