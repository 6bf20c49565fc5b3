WITH turns AS (
    SELECT
        trip_id,
        total_amount,
        (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
            trip_distance, abs(fare_amount), abs(total_amount)) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount < 0 ORDER BY trip_id) AS turn
    FROM raw_trips
    WHERE (fare_amount < 0 AND total_amount < 0) OR (fare_amount > 0 AND total_amount > 0)
)
SELECT reversal.trip_id, charge.trip_id AS charge_trip_id, reversal.total_amount
FROM turns AS reversal
LEFT JOIN turns AS charge
    ON charge.total_amount > 0
    AND charge.ride IS NOT DISTINCT FROM reversal.ride
    AND charge.turn = reversal.turn
WHERE reversal.total_amount < 0
