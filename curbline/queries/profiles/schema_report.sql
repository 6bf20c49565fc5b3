WITH clean_columns AS (
    SELECT
        row_number() OVER ()::INTEGER AS column_no,
        column_name,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE SELECT
    vendor, pulocationid, dolocationid, pu_year, pu_month, pu_date, pu_day, pu_hour, pu_minute,
    do_year, do_month, do_date, do_day, do_hour, do_minute, trip_dur_minute, trip_distance,
    fare_amount, total_amount, passenger_count, trip, payment
    FROM ${clean})
)
SELECT 'raw' AS stage, *, (SELECT count(*) FROM raw_trips) AS n_rows, 19 AS n_columns
FROM ${source_columns}
UNION ALL
SELECT 'clean', *, (SELECT count(*) FROM ${clean}), 22 FROM clean_columns
