SELECT pu_year, pu_month, count(*) AS order_per_month
FROM ${clean}
GROUP BY ALL
ORDER BY pu_year, pu_month
