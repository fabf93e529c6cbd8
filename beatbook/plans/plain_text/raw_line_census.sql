SELECT file_name, count(*) AS total,
       count(*) FILTER (is_dropped) AS dropped,
       count(*) FILTER (NOT is_dropped) AS kept,
       count(*) FILTER (trim(line, ' ') = '') AS blank,
       max(length(line)) FILTER (NOT is_dropped) AS longest
FROM (SELECT *, starts_with(line, 'BR') AS is_dropped FROM incident_lines)
GROUP BY file_name
