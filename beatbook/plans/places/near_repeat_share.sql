WITH kept AS (
    SELECT id, primary_type, occurred_at::DATE AS day, x_coord::HUGEINT AS x, y_coord::HUGEINT AS y
    FROM (${current_rows})
    WHERE primary_type IS NOT NULL AND occurred_at IS NOT NULL
      AND x_coord IS NOT NULL AND y_coord IS NOT NULL AND (x_coord <> 0 OR y_coord <> 0)
), repeats AS (
    SELECT a.id
    FROM kept a
    JOIN (SELECT *, day + unnest([1, 2, 3, 4, 5, 6, 7]) AS later_day FROM kept) b
      ON a.primary_type = b.primary_type AND a.day = b.later_day
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 200 * 200
)
SELECT primary_type, year(day) AS year, count(*) AS total,
       count(*) FILTER (id IN (SELECT id FROM repeats)) AS near_repeats,
       100 * count(*) FILTER (id IN (SELECT id FROM repeats)) / count(*) AS near_repeat_pct
FROM kept
GROUP BY 1, 2
