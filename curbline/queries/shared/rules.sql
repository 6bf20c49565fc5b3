-- The cleaning rules in order.
SELECT * FROM (VALUES
    (1, 'null_vendor'), (2, 'dropoff_year'), (3, 'min_fare'), (4, 'distance'),
    (5, 'under_metered'), (6, 'passengers'), (7, 'duration'),
    (8, 'vendor_code'), (9, 'payment_code'), (10, 'trip_code')
) AS rules(rule_no, rule_name)
