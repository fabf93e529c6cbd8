SELECT year, primary_type,
       row_number() OVER (PARTITION BY year, primary_type ORDER BY total DESC, block NULLS LAST)
           AS rank,
       block, total,
       (20000 * total // sum(all_rows) OVER (PARTITION BY year, primary_type) + 1) // 2 / 100 AS pct
FROM (
    SELECT year(occurred_at) AS year, primary_type, block,
           count(*) FILTER (arrest IS NOT false) AS total, count(*) AS all_rows
    FROM incidents WHERE occurred_at IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10 AND total > 0
