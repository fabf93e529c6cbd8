SELECT * EXCLUDE (old), CASE WHEN version_no > 1 THEN ${changed_fields} END AS changed_fields
FROM (
    SELECT *, row_number() OVER filed AS version_no, lead(updated_at) OVER filed AS valid_to,
           lag(versions) OVER filed AS old
    FROM (SELECT DISTINCT * FROM incidents) versions
    WINDOW filed AS (PARTITION BY id ORDER BY updated_at)
)
