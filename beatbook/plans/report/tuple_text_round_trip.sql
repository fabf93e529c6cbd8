WITH counts AS (
    SELECT block, count(*) AS total,
           block.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n')
                .replace(chr(13), '\r') AS escaped
    FROM incidents
    GROUP BY block
)
SELECT '(' || CASE WHEN block IS NULL THEN 'None'
                   WHEN contains(block, '''') AND NOT contains(block, '"')
                   THEN '"' || escaped || '"'
                   ELSE '''' || replace(escaped, '''', '\''') || '''' END
           || ', ' || total || ')' AS line,
       block, total
FROM counts
