SELECT
    trip_id, vendorid, pulocationid, dolocationid,
    lpep_pickup_datetime AS pu_datetime, lpep_dropoff_datetime AS do_datetime,
    pu_year, pu_month, pu_date, pu_day, pu_hour, pu_minute,
    do_year, do_month, do_date, do_day, do_hour, do_minute,
    trip_dur_second, trip_dur_minute, trip_distance, fare_amount, total_amount,
    passenger_count, trip_type, payment_type
FROM ${clean}
