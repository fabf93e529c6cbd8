SELECT value AS primary_type, count(*) AS total
FROM (
    SELECT DISTINCT ON (key) value
    FROM (${unwrapped_messages})
    WHERE topic = 'type2k18' AND key IS NOT NULL
    ORDER BY sent_at DESC, topic_partition DESC, msg_offset DESC
)
GROUP BY value
