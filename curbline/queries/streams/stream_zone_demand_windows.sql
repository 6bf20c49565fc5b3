SELECT
    pulocationid,
    time_bucket(INTERVAL 30 MINUTE, lpep_pickup_datetime) - to_minutes(head_start) AS window_start,
    count(*) AS n_pickups,
    sum(passenger_count)::BIGINT AS n_passengers
FROM (SELECT *, unnest([0, 30]) AS head_start FROM ${clean})
WHERE pulocationid IS NOT NULL
GROUP BY ALL
