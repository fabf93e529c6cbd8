SELECT * EXCLUDE (topic_partition, msg_offset, sent_at, key, form),
       CASE WHEN sent_at IS NULL THEN 'stored' ELSE 'stream' END AS origin
FROM (
    SELECT * FROM incidents
    UNION ALL BY NAME
    SELECT * FROM (${payload_records}) WHERE id IS NOT NULL AND updated_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, sent_at DESC NULLS FIRST, topic_partition DESC, msg_offset DESC
) = 1
