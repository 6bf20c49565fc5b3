SELECT
    audit,
    row_number() OVER (PARTITION BY audit ORDER BY trip_id)::INTEGER AS row_no,
    trip_id, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime,
    passenger_count, trip_distance, fare_amount, total_amount
FROM (SELECT * FROM ${suspects} UNION ALL BY NAME SELECT *, 'all' AS audit FROM raw_trips)
QUALIFY row_no <= 20
