SELECT i.iucr, i.primary_type,
       CASE WHEN i.iucr IS NULL THEN 'missing_code'
            WHEN c.iucr IS NULL THEN 'unknown_code'
            ELSE 'type_differs' END AS problem,
       c.primary_type AS listed_type, count(*) AS total, min(id) AS first_id
FROM incidents i
LEFT JOIN offense_codes c ON c.iucr = i.iucr
WHERE (i.primary_type = c.primary_type) IS NOT true
GROUP BY ALL
