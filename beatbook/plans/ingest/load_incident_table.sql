SELECT * EXCLUDE (file_name, line, f) FROM (${csv_records:incident_lines})
