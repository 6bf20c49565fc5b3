SELECT
    request_id,
    pu_month,
    count(*) AS order_per_month,
    count(total_amount) AS num_orders,
    coalesce(sum(total_amount), 0) AS income
FROM ${requested}
GROUP BY ALL
