WITH raw_trips AS (SELECT * FROM ${csv_trips} WHERE file_name GLOB '*2020*.csv')
SELECT
    audit, file_name, vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
    ratecodeid, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra,
    mta_tax, tip_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
    congestion_surcharge
FROM ${suspects}
