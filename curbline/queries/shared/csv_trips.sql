-- The typed rows of every headed CSV file.
SELECT
    file_name,
    max(value) FILTER (column_name = 'vendorid')::BIGINT AS vendorid,
    max(value) FILTER (column_name = 'lpep_pickup_datetime')::TIMESTAMP AS lpep_pickup_datetime,
    max(value) FILTER (column_name = 'lpep_dropoff_datetime')::TIMESTAMP AS lpep_dropoff_datetime,
    max(value) FILTER (column_name = 'store_and_fwd_flag')::VARCHAR AS store_and_fwd_flag,
    max(value) FILTER (column_name = 'ratecodeid')::BIGINT AS ratecodeid,
    max(value) FILTER (column_name = 'pulocationid')::BIGINT AS pulocationid,
    max(value) FILTER (column_name = 'dolocationid')::BIGINT AS dolocationid,
    max(value) FILTER (column_name = 'passenger_count')::INTEGER AS passenger_count,
    max(value) FILTER (column_name = 'trip_distance')::DOUBLE AS trip_distance,
    max(value) FILTER (column_name = 'fare_amount')::DOUBLE AS fare_amount,
    max(value) FILTER (column_name = 'extra')::DOUBLE AS extra,
    max(value) FILTER (column_name = 'mta_tax')::DOUBLE AS mta_tax,
    max(value) FILTER (column_name = 'tip_amount')::DOUBLE AS tip_amount,
    max(value) FILTER (column_name = 'ehail_fee')::DOUBLE AS ehail_fee,
    max(value) FILTER (column_name = 'improvement_surcharge')::DOUBLE AS improvement_surcharge,
    max(value) FILTER (column_name = 'total_amount')::DOUBLE AS total_amount,
    max(value) FILTER (column_name = 'payment_type')::BIGINT AS payment_type,
    max(value) FILTER (column_name = 'trip_type')::BIGINT AS trip_type,
    max(value) FILTER (column_name = 'congestion_surcharge')::DOUBLE AS congestion_surcharge
FROM (SELECT *, CASE WHEN readable THEN field END AS value FROM ${csv_fields})
GROUP BY file_name, line_id
