SELECT domestic, count(*) AS total
FROM (${csv_records:incident_lines})
WHERE domestic IS NOT NULL
GROUP BY domestic
