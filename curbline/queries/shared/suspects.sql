-- One row for every audit that reports a raw trip.
SELECT t.*, audit
FROM ${raw} AS t, LATERAL (VALUES
    ('null_vendor', vendorid IS NULL),
    ('dropoff_before', n_passed >= 1 AND year(lpep_dropoff_datetime) < 2020),
    ('dropoff_after', n_passed >= 1 AND year(lpep_dropoff_datetime) > 2020),
    ('year_straddlers', n_passed >= 2 AND year(lpep_pickup_datetime) = 2019),
    ('negative_amounts', n_passed >= 2 AND fare_amount < 0 AND total_amount < 0),
    ('nonpositive_distance', n_passed >= 3 AND trip_distance <= 0),
    ('under_metered', n_passed >= 4 AND under_metered),
    ('passenger_count', n_passed >= 5 AND (passenger_count = 0 OR passenger_count > 4)),
    ('short_duration', n_passed >= 6 AND trip_dur_minute < 1),
    ('overspeed', n_passed >= 7 AND avg_velocity > 100)
) AS audits(audit, reported)
WHERE reported
