SELECT grouping(year, primary_type, district) AS rolled_up, year, primary_type, district,
       count(*) AS total, count(*) FILTER (arrest IS NOT false) AS qualifying,
       (20000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 100
           AS domestic_pct
FROM (SELECT *, year(occurred_at) AS year FROM incidents)
GROUP BY CUBE (year, primary_type, district)
HAVING count(*) > 0
