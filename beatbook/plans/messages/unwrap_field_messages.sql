SELECT DISTINCT topic, topic_partition, msg_offset, sent_at,
       CASE WHEN regexp_full_match(key, '[+-]?[0-9]+') THEN try_cast(key AS BIGINT) END AS id,
       CASE topic WHEN 'type2k18' THEN value
                  WHEN 'crime2k18' THEN flag::VARCHAR
                  ELSE strftime(stated_time, '%m/%d/%Y %I:%M:%S %p') END AS clean_value
FROM (${unwrapped_messages})
WHERE topic IN ('crime2k18', 'type2k18', 'year2k18')
