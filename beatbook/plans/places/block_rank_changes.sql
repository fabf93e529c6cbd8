WITH ranked AS (
    SELECT year(occurred_at) AS year, block, count(*) AS total,
           rank() OVER (PARTITION BY year(occurred_at) ORDER BY count(*) DESC) AS rank
    FROM incidents
    WHERE block IS NOT NULL AND occurred_at IS NOT NULL AND arrest IS NOT false
    GROUP BY 1, 2
)
SELECT r.*, coalesce(p.total, 0) AS previous_total, p.rank AS previous_rank,
       p.rank - r.rank AS climb
FROM ranked r
LEFT JOIN ranked p ON p.block = r.block AND p.year = r.year - 1
