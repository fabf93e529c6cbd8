-- The year, type and block lists of a relation of section counts, with every entry's place.
SELECT *, row_number() OVER (
    PARTITION BY section
    ORDER BY CASE section WHEN 'year' THEN try_cast(key AS BIGINT) ELSE -total END, key NULLS LAST
) AS place
FROM ${source}
WHERE section IN ('year', 'type', 'block')
