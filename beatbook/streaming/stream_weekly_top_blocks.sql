SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, block NULLS LAST)
           AS rank,
       block, count(*) AS total
FROM (
    SELECT block, occurred_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM (${payload_records})
    WHERE occurred_at IS NOT NULL AND arrest IS NOT false
)
GROUP BY window_start, block
QUALIFY rank <= 15
