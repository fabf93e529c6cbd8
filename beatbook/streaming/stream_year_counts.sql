SELECT year(stated_time) AS year, count(*) AS total
FROM (${unwrapped_messages})
WHERE topic = 'year2k18' AND stated_time IS NOT NULL
GROUP BY 1
ORDER BY 1
LIMIT 15
