SELECT * FROM raw_trips WHERE year(lpep_pickup_datetime) = 2020
