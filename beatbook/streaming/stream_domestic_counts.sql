SELECT flag AS domestic, count(*) AS total
FROM (${unwrapped_messages})
WHERE topic = 'crime2k18' AND flag IS NOT NULL
GROUP BY flag
