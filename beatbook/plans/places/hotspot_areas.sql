WITH RECURSIVE cells AS (
    SELECT x_coord // 200 - (x_coord % 200 < 0)::BIGINT AS cell_x,
           y_coord // 200 - (y_coord % 200 < 0)::BIGINT AS cell_y, count(*) AS total
    FROM incidents
    WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL AND (x_coord <> 0 OR y_coord <> 0)
    GROUP BY 1, 2
), hot AS (
    SELECT * FROM cells QUALIFY 2 * total * count(*) OVER () >= 3 * sum(total) OVER ()
), reached (cell_x, cell_y, total, x, y, count_there) AS (
    SELECT *, * FROM hot
    UNION
    SELECT r.cell_x, r.cell_y, r.total, h.*
    FROM reached r
    JOIN hot h ON h.cell_x BETWEEN r.x - 1 AND r.x + 1 AND h.cell_y BETWEEN r.y - 1 AND r.y + 1
)
SELECT cell_x, cell_y, total, min(x) AS area_x, first(y ORDER BY x, y) AS area_y,
       count(*) AS area_cells, sum(count_there)::BIGINT AS area_total
FROM reached
GROUP BY cell_x, cell_y, total
