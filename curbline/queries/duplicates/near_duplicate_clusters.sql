WITH RECURSIVE links AS (
    SELECT a.trip_id AS here, b.trip_id AS there
    FROM raw_trips AS a JOIN raw_trips AS b USING (pulocationid, dolocationid, trip_distance)
    WHERE a.trip_id <> b.trip_id
        AND a.vendorid IS NOT DISTINCT FROM b.vendorid
        AND abs(date_diff('second', a.lpep_pickup_datetime, b.lpep_pickup_datetime)) <= 60
        AND abs(date_diff('second', a.lpep_dropoff_datetime, b.lpep_dropoff_datetime)) <= 60
),
reached(trip_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = trip_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT trip_id, min(origin) AS cluster_id FROM reached GROUP BY trip_id)
