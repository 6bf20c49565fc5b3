SELECT trip_distance, fare_amount, count(*) AS approx_rows
FROM raw_trips
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY trip_distance, fare_amount
QUALIFY count(*) >= 0.0015::DOUBLE * sum(count(*)) OVER ()
