SELECT * FROM raw_trips WHERE trip_distance > 0
