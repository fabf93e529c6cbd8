SELECT line_id, len(p) AS pieces, p[1] AS id_text, p[3] AS date_text, p[4] AS block_text,
       p[6] AS type_text, p[9] AS arrest_text, p[10] AS domestic_text
FROM (SELECT line_id, string_split(line, ',') AS p FROM incident_lines WHERE line NOT LIKE 'BR%')
