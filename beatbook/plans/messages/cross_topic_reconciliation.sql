WITH messages AS (
    SELECT DISTINCT * FROM (${unwrapped_messages})
    WHERE key IS NOT NULL AND topic IN ('block2k18P', 'crime2k18', 'type2k18', 'year2k18')
), counts AS (
    SELECT key AS incident_key,
           count(*) FILTER (topic = 'block2k18P') AS block_messages,
           count(*) FILTER (topic = 'crime2k18') AS flag_messages,
           count(*) FILTER (topic = 'type2k18') AS type_messages,
           count(*) FILTER (topic = 'year2k18') AS year_messages
    FROM messages
    GROUP BY key
), last_messages AS (
    SELECT DISTINCT ON (key, topic) * FROM messages
    ORDER BY sent_at DESC, topic_partition DESC, msg_offset DESC
), last_payloads AS (
    SELECT DISTINCT ON (key) * FROM (${decoded_payloads})
    ORDER BY sent_at DESC, topic_partition DESC, msg_offset DESC
)
SELECT counts.*,
       block_messages = flag_messages AND flag_messages = type_messages
           AND type_messages = year_messages AS balanced,
       CASE WHEN p.form <> 'unreadable' AND t.key IS NOT NULL
            THEN t.value IS NOT DISTINCT FROM nullif(trim(p.primary_type, ' ''"[]'), '')
       END AS type_agrees,
       CASE WHEN p.form <> 'unreadable' AND d.key IS NOT NULL
            THEN d.flag IS NOT DISTINCT FROM p.domestic
       END AS flag_agrees
FROM counts
LEFT JOIN last_payloads p ON p.key = incident_key
LEFT JOIN last_messages t ON t.key = incident_key AND t.topic = 'type2k18'
LEFT JOIN last_messages d ON d.key = incident_key AND d.topic = 'crime2k18'
