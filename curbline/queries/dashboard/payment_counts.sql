SELECT payment, count(*) AS count, row_number() OVER (ORDER BY payment DESC)::INTEGER AS row_no
FROM ${clean}
WHERE passenger_count IN (1, 2)
GROUP BY payment
ORDER BY row_no
