SELECT
    trip_id, payment_type, fare_amount, extra, mta_tax, tip_amount, improvement_surcharge,
    congestion_surcharge, total_amount
FROM ${suspects}
WHERE audit = 'negative_amounts'
