SELECT trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_dur_second, trip_dur_minute
FROM ${suspects}
WHERE audit = 'short_duration'
