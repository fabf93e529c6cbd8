SELECT line_id,
       unnest(['crime2k18', 'type2k18', 'year2k18', 'block2k18P']) AS topic,
       id::VARCHAR AS msg_key,
       unnest([
           domestic::VARCHAR,
           primary_type,
           strftime(occurred_at, '%m/%d/%Y %I:%M:%S %p'),
           -- Patching the empty object leaves the null members out.
           json_merge_patch('{}', to_json(struct_pack(
               id, case_number, occurred_at := strftime(occurred_at, '%Y-%m-%dT%H:%M:%S'), block,
               iucr, primary_type, description, location_description, arrest, domestic, district,
               x_coord, y_coord, updated_at := strftime(updated_at, '%Y-%m-%dT%H:%M:%S')
           )))::VARCHAR
       ]) AS msg_value
FROM (${csv_records:feed_lines})
