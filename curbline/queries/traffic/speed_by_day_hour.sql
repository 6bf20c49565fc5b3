SELECT
    pu_day,
    pu_hour,
    count(*) AS n_trips,
    count(*) FILTER (doubtful = 1) AS n_doubtful,
    median(avg_velocity) FILTER (doubtful = 0) AS median_mph
FROM ${clean}
GROUP BY ALL
