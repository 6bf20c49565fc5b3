-- The zone of every line that holds a JSON object.
WITH features AS (
    SELECT feature_id, try_cast(line_text AS JSON) AS feature,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
        END AS polygons
    FROM zone_geojson_lines
)
SELECT
    feature_id,
    try_cast(feature -> '$.properties.LocationID' AS BIGINT) AS locationid,
    try_cast(feature -> '$.properties.Shape_Area' AS DOUBLE) AS shape_area,
    [[[{'x': v[1], 'y': v[2]} FOR v IN ring] FOR ring IN rings] FOR rings IN polygons] AS geometry
FROM features
WHERE json_type(feature) = 'OBJECT'
