SELECT block, count(*) AS total, count(*) FILTER (arrest IS NOT false) AS qualifying,
       (20000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 100
           AS domestic_pct,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       first(year ORDER BY in_year DESC, year) FILTER (year IS NOT NULL) AS peak_year,
       first(primary_type ORDER BY of_type DESC, primary_type) FILTER (primary_type IS NOT NULL)
           AS top_type,
       count(DISTINCT primary_type) AS type_count
FROM (
    SELECT *, year(occurred_at) AS year,
           count(*) OVER (PARTITION BY block, year(occurred_at)) AS in_year,
           count(*) OVER (PARTITION BY block, primary_type) AS of_type
    FROM incidents
)
GROUP BY block
