SELECT
    vendor, payment, passenger_count, pu_period,
    count(*) AS n_trips,
    count(total_amount) AS num_orders,
    coalesce(sum(total_amount), 0) AS income
FROM (SELECT *, pu_date[:7] AS pu_period FROM ${clean})
GROUP BY CUBE (vendor, payment, passenger_count, pu_period)
HAVING n_trips > 0
