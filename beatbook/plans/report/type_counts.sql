SELECT primary_type, count(*) AS total
FROM (${csv_records:incident_lines})
GROUP BY primary_type
