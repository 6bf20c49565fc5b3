SELECT
    trip_id, vendorid, pulocationid, dolocationid, trip_distance,
    abs(fare_amount) AS fare_amount, abs(total_amount) AS total_amount
FROM ${suspects}
WHERE audit = 'nonpositive_distance'
