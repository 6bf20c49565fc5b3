SELECT * FROM raw_trips WHERE passenger_count BETWEEN 1 AND 4
