-- The clean rows of a relation `trips`, with labels and calendar parts.
SELECT
    t.* REPLACE (abs(fare_amount) AS fare_amount, abs(total_amount) AS total_amount),
    vendor,
    payment,
    trip,
    year(lpep_pickup_datetime)::INTEGER AS pu_year,
    month(lpep_pickup_datetime)::INTEGER AS pu_month,
    strftime(lpep_pickup_datetime, '%Y-%m-%d') AS pu_date,
    strftime(lpep_pickup_datetime, '%a') AS pu_day,
    hour(lpep_pickup_datetime)::INTEGER AS pu_hour,
    minute(lpep_pickup_datetime)::INTEGER AS pu_minute,
    year(lpep_dropoff_datetime)::INTEGER AS do_year,
    month(lpep_dropoff_datetime)::INTEGER AS do_month,
    strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS do_date,
    strftime(lpep_dropoff_datetime, '%a') AS do_day,
    hour(lpep_dropoff_datetime)::INTEGER AS do_hour,
    minute(lpep_dropoff_datetime)::INTEGER AS do_minute
FROM ${measured} AS t
JOIN vendor_codes ON vendor_codes.id = vendorid
JOIN payment_codes ON payment_codes.id = payment_type
JOIN trip_codes ON trip_codes.id = trip_type
WHERE n_passed = 7
