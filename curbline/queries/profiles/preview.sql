SELECT * FROM raw_trips ORDER BY trip_id LIMIT 20
