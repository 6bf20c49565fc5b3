WITH repaired AS (
    SELECT
        trip_id,
        abs(fare_amount) AS fare_amount,
        abs(extra) AS extra,
        abs(mta_tax) AS mta_tax,
        abs(tip_amount) AS tip_amount,
        abs(improvement_surcharge) AS improvement_surcharge,
        abs(congestion_surcharge) AS congestion_surcharge,
        abs(total_amount) AS total_amount,
        [t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.improvement_surcharge,
            t.congestion_surcharge] AS charges,
        len([c FOR c IN list_append(charges, t.total_amount) IF c < 0])::INTEGER AS n_flipped
    FROM raw_trips AS t
)
SELECT
    * EXCLUDE (charges),
    round((total_amount - coalesce(list_sum([abs(c) FOR c IN charges]), 0)) * 100)::BIGINT
        AS unexplained_cents
FROM repaired
