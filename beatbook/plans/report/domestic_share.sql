SELECT (2000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 1000
           AS domestic_fraction,
       (20000 * count(*) FILTER (domestic) // nullif(count(domestic), 0) + 1) // 2 / 100
           AS domestic_pct
FROM (${csv_records:incident_lines})
