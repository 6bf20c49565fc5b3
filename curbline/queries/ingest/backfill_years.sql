WITH years AS (
    SELECT unnest([2019, 2020, 2021]) AS run_year, '*' || run_year || '*.csv' AS pattern
),
trips AS (SELECT * FROM ${csv_trips} JOIN years ON file_name GLOB pattern),
kept AS (SELECT * FROM ${cleaned})
SELECT
    run_year,
    (SELECT count(*) FROM trip_csv_lines WHERE line_no = 1 AND file_name GLOB pattern) AS n_files,
    (SELECT count(*) FROM trips WHERE trips.run_year = years.run_year) AS n_staged,
    (SELECT count(*) FROM kept WHERE kept.run_year = years.run_year) AS n_clean,
    (SELECT coalesce(sum(total_amount), 0) FROM kept WHERE kept.run_year = years.run_year) AS income
FROM years
