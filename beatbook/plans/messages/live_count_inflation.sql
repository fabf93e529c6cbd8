WITH types AS (
    SELECT value AS primary_type, count(*) AS counted,
           count(DISTINCT (topic_partition, msg_offset)) AS sent,
           count(DISTINCT (topic_partition, msg_offset)) FILTER (key IS NULL) AS unkeyed,
           count(DISTINCT key) AS incident_count
    FROM (${unwrapped_messages})
    WHERE topic = 'type2k18'
    GROUP BY value
)
SELECT primary_type, counted, counted - sent AS redelivered,
       sent - unkeyed - incident_count AS sent_again, unkeyed, incident_count,
       100 * (counted - unkeyed - incident_count) / (unkeyed + incident_count) AS inflation_pct
FROM types
