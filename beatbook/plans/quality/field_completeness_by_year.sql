SELECT year, field, count(*) AS total, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count
FROM (
    SELECT year(occurred_at) AS year,
           unnest(['block', 'primary_type', 'location_description', 'district', 'arrest',
                   'domestic']) AS field,
           unnest([block, primary_type, location_description, district, arrest::VARCHAR,
                   domestic::VARCHAR]) AS value
    FROM incidents
)
GROUP BY year, field
