WITH corrected AS (
    WITH trips AS (SELECT *, 2020 AS run_year FROM ${revised})
    SELECT * FROM ${cleaned}
    WHERE payment IN ('Credit card', 'Cash') AND passenger_count IN (1, 2)
)
SELECT
    pu_year,
    pu_month,
    count(*) FILTER (side = 'before') AS orders_before,
    count(*) FILTER (side = 'after') AS orders_after,
    coalesce(sum(total_amount) FILTER (side = 'before'), 0) AS income_before,
    coalesce(sum(total_amount) FILTER (side = 'after'), 0) AS income_after
FROM (
    SELECT 'before' AS side, pu_year, pu_month, total_amount FROM ${selected}
    UNION ALL SELECT 'after', pu_year, pu_month, total_amount FROM corrected
)
GROUP BY ALL
