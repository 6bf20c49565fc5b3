WITH RECURSIVE clean AS (SELECT trip_id, pu_year, pu_month, total_amount FROM ${clean}),
originals AS (
    SELECT * FROM raw_trips
    WHERE trip_id IN (SELECT trip_id FROM clean)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY
            vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ratecodeid,
            pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax,
            tip_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
            congestion_surcharge
        ORDER BY file_month, trip_id
    )
),
turns AS (
    SELECT
        trip_id,
        (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
            trip_distance, abs(fare_amount), abs(total_amount)) AS ride,
        row_number() OVER (PARTITION BY ride, total_amount < 0 ORDER BY trip_id) AS turn
    FROM originals
    WHERE fare_amount * total_amount > 0
),
cancelled AS (SELECT trip_id FROM turns QUALIFY count(*) OVER (PARTITION BY ride, turn) = 2),
standing AS (SELECT * FROM originals WHERE trip_id NOT IN (SELECT trip_id FROM cancelled)),
links AS (
    SELECT a.trip_id AS here, b.trip_id AS there
    FROM standing AS a
    JOIN standing AS b USING (vendorid, pulocationid, dolocationid, trip_distance)
    WHERE a.trip_id <> b.trip_id
        AND abs(date_diff('second', a.lpep_pickup_datetime, b.lpep_pickup_datetime)) <= 60
        AND abs(date_diff('second', a.lpep_dropoff_datetime, b.lpep_dropoff_datetime)) <= 60
),
reached(trip_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = trip_id
)
SELECT pu_year, pu_month, fate, count(*) AS n_trips, coalesce(sum(total_amount), 0) AS income
FROM (
    SELECT
        *,
        CASE
            WHEN trip_id NOT IN (SELECT trip_id FROM originals) THEN 'copy'
            WHEN trip_id IN (SELECT trip_id FROM cancelled) THEN 'cancelled'
            WHEN trip_id IN (SELECT trip_id FROM reached WHERE origin < trip_id) THEN 'echo'
            ELSE 'kept'
        END AS fate
    FROM clean
)
GROUP BY ALL
