WITH staged AS (
    SELECT stage, passenger_count::DOUBLE AS passenger_count, trip_distance, trip_dur_minute,
        if(stage = 'raw', fare_amount, abs(fare_amount)) AS fare_amount,
        if(stage = 'raw', total_amount, abs(total_amount)) AS total_amount
    FROM (VALUES ('raw', 0), ('passengers', 6), ('duration', 7)) AS stages(stage, n_rules)
    LEFT JOIN ${raw} ON n_passed >= n_rules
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
FROM staged UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (stage))))
GROUP BY stage, measure
