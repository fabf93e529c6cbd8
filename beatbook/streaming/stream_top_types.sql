SELECT row_number() OVER (ORDER BY count(*) DESC, value NULLS LAST) AS rank,
       value AS primary_type, count(*) AS total
FROM (${unwrapped_messages})
WHERE topic = 'type2k18'
GROUP BY value
QUALIFY rank <= 15
