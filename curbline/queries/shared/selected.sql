-- The clean trips in the dashboard's default selection.
SELECT * FROM ${clean}
WHERE payment IN ('Credit card', 'Cash') AND passenger_count IN (1, 2)
