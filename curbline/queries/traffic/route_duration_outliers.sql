SELECT
    trip_id, pulocationid, dolocationid, trip_dur_second,
    quantile_cont(trip_dur_second, 0.25) OVER route AS q1,
    quantile_cont(trip_dur_second, 0.75) OVER route AS q3
FROM ${clean}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY count(*) OVER route >= 10
    AND trip_dur_second NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
