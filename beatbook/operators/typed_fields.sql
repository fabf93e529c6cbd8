-- A select list: the typed record from the list of texts "f", whose times are written as in CSV.
CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
nullif(f[2], '') AS case_number,
CASE WHEN regexp_full_match(f[3], ${clock_shape})
     THEN try_strptime(upper(f[3]), '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
nullif(f[4], '') AS block,
nullif(f[5], '') AS iucr,
nullif(f[6], '') AS primary_type,
nullif(f[7], '') AS description,
nullif(f[8], '') AS location_description,
CASE lower(f[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
nullif(f[11], '') AS district,
CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN try_cast(f[12] AS BIGINT) END AS x_coord,
CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN try_cast(f[13] AS BIGINT) END AS y_coord,
CASE WHEN regexp_full_match(f[14], ${clock_shape})
     THEN try_strptime(upper(f[14]), '%m/%d/%Y %I:%M:%S %p') END AS updated_at
