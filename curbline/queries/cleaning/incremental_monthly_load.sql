SELECT
    pu_year,
    pu_month,
    count(*) AS n_trips,
    count(DISTINCT file_month) AS n_deliveries,
    count(*) FILTER (date_diff('month', lpep_pickup_datetime, file_month) > 0) AS n_late,
    coalesce(sum(total_amount), 0) AS income
FROM ${clean}
GROUP BY ALL
