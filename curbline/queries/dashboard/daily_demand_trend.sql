WITH days AS (
    SELECT day::DATE AS pu_date, count(trip_id) AS n_trips, coalesce(sum(total_amount), 0) AS income
    FROM generate_series(DATE '2019-12-31', DATE '2020-12-31', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN ${selected} ON lpep_pickup_datetime::DATE = day
    GROUP BY day
)
SELECT
    *,
    avg(n_trips) OVER (ORDER BY pu_date ROWS 6 PRECEDING) AS avg_7d,
    sum(income) OVER (ORDER BY pu_date) AS running_income
FROM days
