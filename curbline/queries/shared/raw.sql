-- The raw trips, measured against the rules for 2020.
WITH trips AS (SELECT *, 2020 AS run_year FROM raw_trips)
SELECT * FROM ${measured}
