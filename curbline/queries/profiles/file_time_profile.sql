SELECT
    file_month,
    count(*) AS n_rows,
    count(*) FILTER (months_ahead < 0) AS n_before,
    count(*) FILTER (months_ahead = 0) AS n_within,
    count(*) FILTER (months_ahead > 0) AS n_after,
    count(*) FILTER (months_ahead IS NULL) AS n_no_pickup,
    min(lpep_pickup_datetime) AS first_pickup,
    max(lpep_pickup_datetime) AS last_pickup,
    min(lpep_dropoff_datetime) AS first_dropoff,
    max(lpep_dropoff_datetime) AS last_dropoff
FROM (SELECT *, date_diff('month', file_month, lpep_pickup_datetime) AS months_ahead FROM raw_trips)
GROUP BY file_month
