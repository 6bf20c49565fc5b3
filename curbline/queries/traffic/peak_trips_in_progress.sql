WITH changes(instant, change) AS (
    SELECT lpep_pickup_datetime, 1 FROM ${clean}
    UNION ALL SELECT lpep_dropoff_datetime, -1 FROM ${clean}
    UNION ALL SELECT *, 0 FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 DAY)
),
levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM changes
    GROUP BY instant
)
SELECT instant::DATE AS trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE year(instant) = 2020
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
