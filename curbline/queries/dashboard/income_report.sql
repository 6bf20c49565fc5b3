SELECT pu_month, count(total_amount) AS num_orders, coalesce(sum(total_amount), 0) AS income
FROM ${selected}
GROUP BY ALL
ORDER BY pu_month
