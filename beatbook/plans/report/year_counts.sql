SELECT year(occurred_at) AS year, count(*) AS total
FROM (${csv_records:incident_lines})
WHERE occurred_at IS NOT NULL
GROUP BY 1
