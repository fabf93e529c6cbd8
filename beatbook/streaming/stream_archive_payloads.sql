WITH payloads AS (${decoded_payloads})
SELECT DISTINCT topic_partition, msg_offset,
       CASE WHEN p.form IS NULL THEN 'header'
            WHEN p.form = 'unreadable' THEN 'unreadable'
            WHEN p.id IS NULL THEN 'no_id'
            ELSE 'archived' END AS outcome,
       m.sent_at::DATE AS sent_date, a.id, a.occurred_at, a.block, a.primary_type
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'block2k18P') m
LEFT JOIN (SELECT DISTINCT * FROM payloads) p USING (topic_partition, msg_offset)
LEFT JOIN (SELECT DISTINCT * FROM payloads WHERE id IS NOT NULL) a
    USING (topic_partition, msg_offset)
