SELECT *, 2020 AS do_year FROM raw_trips WHERE year(lpep_dropoff_datetime) = 2020
