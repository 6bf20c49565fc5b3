WITH mentions(locationid, place) AS (
    SELECT locationid, 'lookup' FROM zone_lookup
    UNION ALL SELECT locationid, 'shape' FROM zone_shapes
    UNION ALL SELECT pulocationid, 'pickup' FROM raw_trips
    UNION ALL SELECT dolocationid, 'dropoff' FROM raw_trips
)
SELECT
    locationid,
    bool_or(place = 'lookup') AS in_lookup,
    count(*) FILTER (place = 'shape') AS n_shapes,
    count(*) FILTER (place = 'pickup') AS n_pickups,
    count(*) FILTER (place = 'dropoff') AS n_dropoffs,
    CASE
        WHEN NOT in_lookup THEN 'unlisted'
        WHEN n_shapes = 0 THEN 'no_shape'
        WHEN n_shapes > 1 THEN 'many_shapes'
        WHEN n_pickups = 0 AND n_dropoffs = 0 THEN 'unused'
        ELSE 'ok'
    END AS status
FROM mentions
WHERE locationid IS NOT NULL
GROUP BY locationid
