WITH labels(column_name, code, label) AS (
    VALUES
        ('vendorid', 1, 'Creative Mobile Technologies, LLC'), ('vendorid', 2, 'VeriFone Inc'),
        ('ratecodeid', 1, 'Standard rate'), ('ratecodeid', 2, 'JFK'),
        ('ratecodeid', 3, 'Newark'), ('ratecodeid', 4, 'Nassau or Westchester'),
        ('ratecodeid', 5, 'Negotiated fare'), ('ratecodeid', 6, 'Group ride'),
        ('payment_type', 1, 'Credit card'), ('payment_type', 2, 'Cash'),
        ('payment_type', 3, 'No charge'), ('payment_type', 4, 'Dispute'),
        ('payment_type', 5, 'Unknown'), ('payment_type', 6, 'Voided trip'),
        ('trip_type', 1, 'Street-hail'), ('trip_type', 2, 'Dispatch')
)
SELECT column_name, code, label IS NOT NULL AS listed, label, n_rows
FROM ${code_counts} LEFT JOIN labels USING (column_name, code)
