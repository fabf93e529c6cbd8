WITH messages AS (SELECT DISTINCT topic, key, value, flag, sent_at FROM (${unwrapped_messages}))
SELECT t.value AS primary_type, count(DISTINCT key) AS total,
       count(DISTINCT key) FILTER (d.flag) AS domestic_total,
       (20000 * domestic_total // total + 1) // 2 / 100 AS domestic_pct
FROM messages t
JOIN messages d USING (key)
WHERE t.topic = 'type2k18' AND d.topic = 'crime2k18' AND d.flag IS NOT NULL
  AND abs(epoch_us(t.sent_at) - epoch_us(d.sent_at)) <= 60000000
GROUP BY t.value
