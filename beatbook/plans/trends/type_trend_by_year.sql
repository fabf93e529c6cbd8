WITH counts AS (
    SELECT year(occurred_at) AS year, primary_type, count(*) AS total
    FROM incidents WHERE occurred_at IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT year) FROM counts)) AS year, primary_type
    FROM (SELECT DISTINCT primary_type FROM counts)
), filled AS (
    SELECT g.*, coalesce(c.total, 0) AS total, p.total AS previous
    FROM grid g
    LEFT JOIN counts c ON c.year = g.year AND c.primary_type IS NOT DISTINCT FROM g.primary_type
    LEFT JOIN counts p ON p.year = g.year - 1 AND p.primary_type IS NOT DISTINCT FROM g.primary_type
)
SELECT year, primary_type, total,
       100 * total / sum(total) OVER (PARTITION BY year) AS share_pct,
       rank() OVER (PARTITION BY year ORDER BY total DESC) AS rank,
       100 * (total - previous) / previous AS change_pct
FROM filled
