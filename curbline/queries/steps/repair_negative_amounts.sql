SELECT * REPLACE (abs(fare_amount) AS fare_amount, abs(total_amount) AS total_amount)
FROM raw_trips
