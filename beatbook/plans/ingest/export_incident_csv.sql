SELECT * REPLACE (
    date_trunc('second', occurred_at) AS occurred_at,
    date_trunc('second', updated_at) AS updated_at,
    nullif(translate(case_number, e'\r\n', '  '), '') AS case_number,
    nullif(translate(block, e'\r\n', '  '), '') AS block,
    nullif(translate(iucr, e'\r\n', '  '), '') AS iucr,
    nullif(translate(primary_type, e'\r\n', '  '), '') AS primary_type,
    nullif(translate(description, e'\r\n', '  '), '') AS description,
    nullif(translate(location_description, e'\r\n', '  '), '') AS location_description,
    nullif(translate(district, e'\r\n', '  '), '') AS district
)
FROM (${current_rows})
