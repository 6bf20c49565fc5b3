WITH trips AS (SELECT *, 2020 AS run_year FROM ${csv_trips} WHERE file_name GLOB '*2020*.csv')
SELECT
    vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
    month(lpep_pickup_datetime)::INTEGER AS month,
    strftime(lpep_pickup_datetime, '%a') AS pu_day,
    hour(lpep_pickup_datetime)::INTEGER AS pu_time,
    pulocationid, dolocationid, passenger_count, trip_dur_minute AS trip_time_min,
    trip_distance, payment_type, fare_amount, total_amount
FROM ${measured}
WHERE year(lpep_pickup_datetime) = 2020
