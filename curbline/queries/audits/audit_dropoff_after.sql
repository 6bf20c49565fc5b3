SELECT trip_id, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime
FROM ${suspects}
WHERE audit = 'dropoff_after'
