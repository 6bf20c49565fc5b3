SELECT
    trip_id, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
    year(lpep_dropoff_datetime)::INTEGER AS do_year,
    if(do_year < 2020, 'before', 'after') AS side
FROM raw_trips
WHERE vendorid IS NOT NULL AND do_year <> 2020
