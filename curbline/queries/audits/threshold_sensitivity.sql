WITH listed AS (
    SELECT * FROM ${raw}
    WHERE year(lpep_dropoff_datetime) = 2020
        AND trip_distance > 0
        AND vendorid IN (SELECT id FROM vendor_codes)
        AND payment_type IN (SELECT id FROM payment_codes)
        AND trip_type IN (SELECT id FROM trip_codes)
),
grid AS (
    SELECT * FROM
        (SELECT unnest([0, 2.5, 5])::DOUBLE AS min_fare),
        (SELECT unnest([4, 6]) AS max_passengers),
        (SELECT unnest([10, 20, 40]) AS meter_miles),
        (SELECT unnest([1, 2, 5]) AS min_minutes)
)
SELECT grid.*, count(trip_id) AS n_trips, coalesce(sum(abs(total_amount)), 0) AS income
FROM grid LEFT JOIN listed
    ON abs(fare_amount) >= min_fare
    AND passenger_count BETWEEN 1 AND max_passengers
    AND trip_dur_minute >= min_minutes
    AND (trip_distance <= meter_miles OR total_amount IS NULL OR abs(fare_amount) >= metered_fare)
GROUP BY ALL
