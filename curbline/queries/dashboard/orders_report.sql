SELECT pu_month, count(*) AS order_per_month FROM ${selected} GROUP BY ALL ORDER BY pu_month
