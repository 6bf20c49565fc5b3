-- The declared columns of a trip record.
SELECT * FROM (VALUES
    (1, 'vendorid', 'bigint'),
    (2, 'lpep_pickup_datetime', 'timestamp_ntz'),
    (3, 'lpep_dropoff_datetime', 'timestamp_ntz'),
    (4, 'store_and_fwd_flag', 'string'),
    (5, 'ratecodeid', 'bigint'),
    (6, 'pulocationid', 'bigint'),
    (7, 'dolocationid', 'bigint'),
    (8, 'passenger_count', 'int'),
    (9, 'trip_distance', 'double'),
    (10, 'fare_amount', 'double'),
    (11, 'extra', 'double'),
    (12, 'mta_tax', 'double'),
    (13, 'tip_amount', 'double'),
    (14, 'ehail_fee', 'double'),
    (15, 'improvement_surcharge', 'double'),
    (16, 'total_amount', 'double'),
    (17, 'payment_type', 'bigint'),
    (18, 'trip_type', 'bigint'),
    (19, 'congestion_surcharge', 'double')
) AS declared(column_no, column_name, data_type)
