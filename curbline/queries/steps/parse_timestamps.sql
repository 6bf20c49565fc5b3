SELECT * RENAME (lpep_pickup_datetime AS pu_datetime, lpep_dropoff_datetime AS do_datetime)
FROM raw_trips
