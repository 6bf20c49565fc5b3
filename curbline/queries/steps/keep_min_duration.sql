SELECT * FROM raw_trips WHERE lpep_dropoff_datetime >= lpep_pickup_datetime + INTERVAL 30 SECOND
