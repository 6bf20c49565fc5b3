-- The rows of a relation `trips` with their durations, meter fare and the rules that they pass.
SELECT
    *,
    date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) AS trip_dur_second,
    round(trip_dur_second / 60) + 0 AS trip_dur_minute,
    trip_distance / nullif(trip_dur_minute / 60, 0) AS avg_velocity,
    coalesce(avg_velocity < 3 OR avg_velocity > 100, false)::INTEGER AS doubtful,
    2.5 + floor(trip_distance / 0.2::DOUBLE) * 0.5 AS metered_fare,
    coalesce(trip_distance > 40 AND abs(fare_amount) < metered_fare, false) AS under_metered,
    [
        vendorid IS NOT NULL,
        coalesce(year(lpep_dropoff_datetime) = run_year, false),
        coalesce(abs(fare_amount) >= 2.5, false),
        coalesce(trip_distance > 0, false),
        NOT under_metered OR total_amount IS NULL,
        coalesce(passenger_count BETWEEN 1 AND 4, false),
        coalesce(trip_dur_second >= 30, false)
    ] AS passes,
    coalesce(list_position(passes, false) - 1, 7) AS n_passed
FROM trips
