SELECT t.* REPLACE (abs(fare_amount) AS fare_amount, abs(total_amount) AS total_amount)
FROM raw_trips AS t
ANTI JOIN (SELECT * FROM ${suspects} WHERE audit = 'under_metered') AS rejected
    ON t.trip_distance = rejected.trip_distance
    AND abs(t.fare_amount) = abs(rejected.fare_amount)
    AND abs(t.total_amount) = abs(rejected.total_amount)
