SELECT
    vendor, pu_year, pu_month,
    count(*) AS n_trips,
    count(total_amount) AS num_orders,
    coalesce(sum(total_amount), 0) AS income
FROM ${selected}
GROUP BY ALL
