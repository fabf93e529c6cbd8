-- An expression: the fields, but for the filing time, in which the row differs from the row "old".
concat_ws(',',
    CASE WHEN case_number IS DISTINCT FROM old.case_number THEN 'case_number' END,
    CASE WHEN occurred_at IS DISTINCT FROM old.occurred_at THEN 'occurred_at' END,
    CASE WHEN block IS DISTINCT FROM old.block THEN 'block' END,
    CASE WHEN iucr IS DISTINCT FROM old.iucr THEN 'iucr' END,
    CASE WHEN primary_type IS DISTINCT FROM old.primary_type THEN 'primary_type' END,
    CASE WHEN description IS DISTINCT FROM old.description THEN 'description' END,
    CASE WHEN location_description IS DISTINCT FROM old.location_description
         THEN 'location_description' END,
    CASE WHEN arrest IS DISTINCT FROM old.arrest THEN 'arrest' END,
    CASE WHEN domestic IS DISTINCT FROM old.domestic THEN 'domestic' END,
    CASE WHEN district IS DISTINCT FROM old.district THEN 'district' END,
    CASE WHEN x_coord IS DISTINCT FROM old.x_coord THEN 'x_coord' END,
    CASE WHEN y_coord IS DISTINCT FROM old.y_coord THEN 'y_coord' END
)
