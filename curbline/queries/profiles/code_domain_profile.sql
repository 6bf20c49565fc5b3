WITH labels(column_name, code, label) AS (
    SELECT 'vendorid', id, vendor FROM vendor_codes
    UNION ALL SELECT 'ratecodeid', id, rate FROM rate_codes
    UNION ALL SELECT 'payment_type', id, payment FROM payment_codes
    UNION ALL SELECT 'trip_type', id, trip FROM trip_codes
)
SELECT column_name, code, label IS NOT NULL AS listed, label, n_rows
FROM ${code_counts} LEFT JOIN labels USING (column_name, code)
