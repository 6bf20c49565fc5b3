-- The raw trips after each trip's winning revision has been applied.
SELECT
    trip_id, revision_id,
    vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid,
    pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
    congestion_surcharge
FROM (SELECT *, false AS withdrawn FROM raw_trips UNION ALL BY NAME SELECT * FROM trip_revisions)
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY trip_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
