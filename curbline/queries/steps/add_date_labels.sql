SELECT
    *,
    strftime(lpep_pickup_datetime, '%Y-%m-%d') AS pu_date,
    strftime(lpep_pickup_datetime, '%a') AS pu_day,
    strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS do_date,
    strftime(lpep_dropoff_datetime, '%a') AS do_day
FROM raw_trips
