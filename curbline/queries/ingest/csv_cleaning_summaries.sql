WITH trips AS (SELECT *, 2020 AS run_year FROM ${csv_trips} WHERE file_name GLOB '*2020*.csv'),
staged AS (
    SELECT
        stage, vendorid, pulocationid, dolocationid, passenger_count, trip_distance, trip_type,
        payment_type, trip_dur_minute, trip_dur_second,
        abs(fare_amount) AS fare_amount,
        abs(total_amount) AS total_amount,
        year(lpep_pickup_datetime) AS pu_year,
        month(lpep_pickup_datetime) AS pu_month,
        hour(lpep_pickup_datetime) AS pu_hour,
        minute(lpep_pickup_datetime) AS pu_minute,
        year(lpep_dropoff_datetime) AS do_year,
        month(lpep_dropoff_datetime) AS do_month,
        hour(lpep_dropoff_datetime) AS do_hour,
        minute(lpep_dropoff_datetime) AS do_minute
    FROM (VALUES ('passengers', 6), ('features', 6), ('duration', 7)) AS stages(stage, n_rules)
    LEFT JOIN ${measured} ON n_passed >= n_rules
)
SELECT
    stage,
    measure,
    count(value) AS n_values,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    min(value) AS min_value,
    quantile_disc(value, 0.25) AS p25,
    quantile_disc(value, 0.5) AS p50,
    quantile_disc(value, 0.75) AS p75,
    max(value) AS max_value
FROM (SELECT stage, COLUMNS(* EXCLUDE (stage))::DOUBLE FROM staged)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (stage))))
WHERE stage <> 'passengers' OR measure = 'do_year'
    OR NOT regexp_matches(measure, '^(pu|do|trip_dur)_')
GROUP BY stage, measure
