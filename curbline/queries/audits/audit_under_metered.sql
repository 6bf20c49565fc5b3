SELECT
    trip_id, trip_distance, abs(fare_amount) AS fare_amount, abs(total_amount) AS total_amount,
    metered_fare, total_amount IS NOT NULL AS removed
FROM ${suspects}
WHERE audit = 'under_metered'
