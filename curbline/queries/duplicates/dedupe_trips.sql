SELECT trip_id, file_month, count(*) OVER copies AS n_copies
FROM raw_trips
WINDOW copies AS (
    PARTITION BY
        vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid,
        pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
        tip_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
        congestion_surcharge
)
QUALIFY row_number() OVER (copies ORDER BY file_month, trip_id) = 1
