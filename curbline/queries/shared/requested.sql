-- Every request with every clean trip that it selects.
SELECT request_id, pu_month, pu_date, pu_day, pu_hour, total_amount
FROM slice_requests
JOIN (SELECT DISTINCT vendor, payment, passenger_count FROM ${clean})
    ON list_contains(vendor_list, vendor)
    AND (payment_list IS NULL OR list_contains(payment_list, payment))
    AND passenger_count BETWEEN min_passengers AND max_passengers
JOIN ${clean} USING (vendor, payment, passenger_count)
