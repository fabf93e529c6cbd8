WITH positions AS (
    SELECT topic, topic_partition, msg_offset, sent_at, count(*) AS copies,
           lag(msg_offset) OVER arrival AS offset_before,
           max(sent_at) OVER arrival AS latest
    FROM topic_messages
    GROUP BY topic, topic_partition, msg_offset, sent_at
    WINDOW arrival AS (PARTITION BY topic, topic_partition ORDER BY msg_offset)
)
SELECT topic, topic_partition, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(msg_offset - offset_before - 1), 0)::BIGINT AS missing,
       count(*) FILTER (msg_offset - offset_before > 1) AS gaps,
       count(*) FILTER (sent_at < latest) AS out_of_order
FROM positions
GROUP BY topic, topic_partition
