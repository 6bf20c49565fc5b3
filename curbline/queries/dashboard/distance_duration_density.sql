SELECT
    floor(trip_distance)::BIGINT AS miles_from,
    trip_dur_minute::BIGINT // 5 * 5 AS minutes_from,
    count(*) AS n_trips,
    avg(fare_amount) AS mean_fare
FROM ${selected}
GROUP BY ALL
