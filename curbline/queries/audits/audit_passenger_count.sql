SELECT trip_id, vendorid, passenger_count, trip_distance
FROM ${suspects}
WHERE audit = 'passenger_count'
