SELECT domestic_text AS token, count(*) AS total
FROM (${raw_field_projection})
WHERE domestic_text LIKE '%true%' OR domestic_text LIKE '%false%'
GROUP BY token
