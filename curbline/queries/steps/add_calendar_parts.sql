SELECT
    *,
    year(lpep_pickup_datetime)::INTEGER AS pu_year,
    month(lpep_pickup_datetime)::INTEGER AS pu_month,
    hour(lpep_pickup_datetime)::INTEGER AS pu_hour,
    minute(lpep_pickup_datetime)::INTEGER AS pu_minute,
    year(lpep_dropoff_datetime)::INTEGER AS do_year,
    month(lpep_dropoff_datetime)::INTEGER AS do_month,
    hour(lpep_dropoff_datetime)::INTEGER AS do_hour,
    minute(lpep_dropoff_datetime)::INTEGER AS do_minute
FROM raw_trips
