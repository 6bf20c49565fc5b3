SELECT
    min(trip_id) AS first_trip_id,
    lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
    count(*) AS n_rows,
    count(*) FILTER (vendorid IS NULL) AS n_null_vendor,
    count(DISTINCT fare_amount) AS n_fares,
    min(fare_amount) AS min_fare,
    max(fare_amount) AS max_fare
FROM raw_trips
GROUP BY ALL
HAVING n_rows > 1
