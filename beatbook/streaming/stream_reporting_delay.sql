SELECT sent_at::DATE AS sent_date,
       CASE WHEN stated_time IS NULL THEN 'undated'
            WHEN sent_at < stated_time THEN 'ahead'
            WHEN sent_at < stated_time + INTERVAL 24 HOURS THEN 'day'
            WHEN sent_at < stated_time + INTERVAL 168 HOURS THEN 'week'
            ELSE 'later' END AS band,
       count(*) AS total
FROM (${unwrapped_messages})
WHERE topic = 'year2k18'
GROUP BY sent_date, band
