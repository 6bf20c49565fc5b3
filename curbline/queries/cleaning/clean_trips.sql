SELECT
    trip_id,
    vendor, pulocationid, dolocationid, pu_year, pu_month, pu_date, pu_day, pu_hour, pu_minute,
    do_year, do_month, do_date, do_day, do_hour, do_minute, trip_dur_minute, trip_distance,
    fare_amount, total_amount, passenger_count, trip, payment
FROM ${clean}
