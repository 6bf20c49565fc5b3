WITH steps AS (
    SELECT
        vendor,
        lag(lpep_pickup_datetime) OVER (PARTITION BY vendor ORDER BY lpep_pickup_datetime)
            AS gap_start,
        lpep_pickup_datetime AS gap_end
    FROM raw_trips JOIN vendor_codes ON id = vendorid
    WHERE year(lpep_pickup_datetime) = 2020
)
SELECT
    *,
    date_diff('second', gap_start, gap_end) AS gap_seconds,
    (
        SELECT count(*) FROM raw_trips
        WHERE vendorid IS NULL
            AND lpep_pickup_datetime > gap_start AND lpep_pickup_datetime < gap_end
    ) AS n_null_vendor
FROM steps
WHERE gap_seconds > 14400
