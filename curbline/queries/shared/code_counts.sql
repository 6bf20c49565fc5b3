-- How often each code occurs in the four coded columns.
SELECT column_name, value::BIGINT AS code, count(*) AS n_rows
FROM ${source_values}
WHERE column_name IN ('vendorid', 'ratecodeid', 'payment_type', 'trip_type') AND value IS NOT NULL
GROUP BY ALL
