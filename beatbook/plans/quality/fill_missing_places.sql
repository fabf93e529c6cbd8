WITH places AS (
    SELECT *, x_coord NOT NULL AND y_coord NOT NULL AND (x_coord <> 0 OR y_coord <> 0) AS located
    FROM (${current_rows})
), points AS (
    SELECT block, x_coord AS usual_x, y_coord AS usual_y FROM places WHERE located
    GROUP BY block, x_coord, y_coord
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, x_coord, y_coord) = 1
), districts AS (
    SELECT block, district AS usual_district FROM places WHERE district NOT NULL
    GROUP BY block, district
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, district) = 1
)
SELECT id, block,
       if(located, x_coord, usual_x) AS x_coord,
       if(located, y_coord, usual_y) AS y_coord,
       coalesce(places.district, usual_district) AS district,
       NOT located AND usual_x NOT NULL AS point_filled,
       places.district IS NULL AND usual_district NOT NULL AS district_filled
FROM places LEFT JOIN points USING (block) LEFT JOIN districts USING (block)
WHERE NOT located OR places.district IS NULL
