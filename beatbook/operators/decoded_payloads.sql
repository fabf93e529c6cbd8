-- All whole-record messages but headers, with their form and their typed fields.
WITH shaped AS (
    SELECT *,
           '(?s:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")' AS item,
           CASE WHEN regexp_full_match(
                         msg_value, '\s*\[\s*(' || item || '\s*(,\s*' || item || '\s*)*)?\]\s*')
                THEN 'list'
                WHEN json_type(try_cast(msg_value AS JSON)) = 'OBJECT' THEN 'json'
                ELSE 'unreadable' END AS form,
           CASE form WHEN 'json' THEN msg_value END AS object
    FROM (${unwrapped_messages})
    WHERE topic = 'block2k18P'
), texts AS (
    SELECT *, CASE form
        WHEN 'list' THEN [
            array_to_string([
                CASE WHEN token[1] <> '\' THEN token
                     WHEN length(token) > 2 THEN chr(try_cast('0x' || token[3:] AS INTEGER))
                     WHEN token = '\t' THEN chr(9)
                     WHEN token = '\n' THEN chr(10)
                     WHEN token = '\r' THEN chr(13)
                     WHEN token[2] IN ('\', '''', '"') THEN token[2]
                     ELSE token END
                FOR token IN regexp_extract_all(
                    quoted[2:-2], '(?s)[^\\]+|\\x[0-9a-f]{2}|\\u[0-9a-f]{4}|\\U[0-9a-f]{8}|\\.')
            ], '')
            FOR quoted IN regexp_extract_all(msg_value, item)
        ]
        WHEN 'json' THEN [
            CASE WHEN name IN ('id', 'arrest', 'domestic', 'x_coord', 'y_coord') THEN object ->> name
                 WHEN json_type(object, name) <> 'VARCHAR' THEN NULL
                 WHEN NOT ends_with(name, '_at') THEN object ->> name
                 WHEN regexp_full_match(object ->> name, '\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d')
                 THEN strftime(
                     try_strptime(object ->> name, '%Y-%m-%dT%H:%M:%S'), '%m/%d/%Y %I:%M:%S %p')
            END
            FOR name IN [
                'id', 'case_number', 'occurred_at', 'block', 'iucr', 'primary_type', 'description',
                'location_description', 'arrest', 'domestic', 'district', 'x_coord', 'y_coord',
                'updated_at'
            ]
        ] END AS f
    FROM shaped
)
SELECT topic_partition, msg_offset, sent_at, key, form, ${typed_fields}
FROM texts
