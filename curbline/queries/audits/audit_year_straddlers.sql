SELECT
    trip_id, lpep_pickup_datetime, lpep_dropoff_datetime,
    2019 AS pu_year, trip_distance, total_amount
FROM ${suspects}
WHERE audit = 'year_straddlers'
