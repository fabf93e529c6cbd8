SELECT substr(split_part(date_text, ' ', 1), 7, 4) AS year_text, count(*) AS total
FROM (${raw_field_projection})
WHERE NOT contains('2018', date_text)
GROUP BY year_text
