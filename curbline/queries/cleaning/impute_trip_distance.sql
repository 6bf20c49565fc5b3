WITH routes AS (
    SELECT pulocationid, dolocationid, median(trip_distance) AS miles, count(*) AS n
    FROM ${clean}
    GROUP BY ALL
    HAVING n >= 5
),
overall AS (SELECT median(trip_distance) AS miles, count(*) AS n FROM ${clean})
SELECT
    trip_id,
    coalesce(routes.miles, overall.miles) AS imputed_distance,
    if(routes.n IS NULL, 'overall', 'route') AS basis,
    coalesce(routes.n, overall.n) AS n_donors
FROM raw_trips LEFT JOIN routes USING (pulocationid, dolocationid), overall
WHERE coalesce(trip_distance, 0) <= 0
