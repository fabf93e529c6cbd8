-- All messages but headers, with the unwrapped key and value, and the value as a flag and a time.
SELECT *,
       CASE lower(value) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
       CASE WHEN regexp_full_match(value, ${clock_shape})
            THEN try_strptime(upper(value), '%m/%d/%Y %I:%M:%S %p') END AS stated_time
FROM (
    SELECT *,
           nullif(trim(msg_key, ' ''"[]'), '') AS key,
           nullif(trim(msg_value, ' ''"[]'), '') AS value
    FROM topic_messages
)
WHERE key IS DISTINCT FROM 'BR'
