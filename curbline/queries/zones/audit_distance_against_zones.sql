WITH boxes AS (
    SELECT locationid, min(v.x) AS west, max(v.x) AS east, min(v.y) AS south, max(v.y) AS north
    FROM (SELECT locationid, unnest(flatten(flatten(geometry))) AS v FROM zone_shapes)
    WHERE v.x IS NOT NULL AND v.y IS NOT NULL
    GROUP BY locationid
)
SELECT
    trip_id, pulocationid, dolocationid, trip_distance,
    sqrt(
        greatest(greatest(a.west, b.west) - least(a.east, b.east), 0) ** 2
        + greatest(greatest(a.south, b.south) - least(a.north, b.north), 0) ** 2
    ) / 1609.344 AS min_miles
FROM ${clean}
JOIN boxes AS a ON a.locationid = pulocationid
JOIN boxes AS b ON b.locationid = dolocationid
WHERE trip_distance < min_miles
