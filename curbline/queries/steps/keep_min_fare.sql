SELECT * FROM raw_trips WHERE abs(fare_amount) >= 2.5
