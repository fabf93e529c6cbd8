SELECT primary_type, location_description, count(*) AS total,
       (20000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 100
           AS domestic_pct,
       (20000 * count(*) FILTER (arrest AND domestic)
           // nullif(count(arrest) FILTER (domestic), 0) + 1) // 2 / 100 AS domestic_arrest_pct,
       (20000 * count(*) FILTER (arrest AND NOT domestic)
           // nullif(count(arrest) FILTER (NOT domestic), 0) + 1) // 2 / 100 AS other_arrest_pct
FROM incidents
GROUP BY primary_type, location_description
