SELECT * EXCLUDE (trip_type, id) FROM raw_trips JOIN trip_codes ON id = trip_type
