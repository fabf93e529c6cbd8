SELECT *
FROM (${current_rows})
JOIN (
    SELECT id, count(DISTINCT updated_at) AS versions, count(*) AS stored_rows
    FROM incidents
    GROUP BY id
) USING (id)
