-- Runs of a zone's clean pickups that are at most ten minutes apart.
WITH steps AS (
    SELECT pulocationid, lpep_pickup_datetime AS pickup, count(*) AS n,
        coalesce(pickup > lag(pickup) OVER in_order + INTERVAL 600 SECOND, true) AS begins
    FROM ${clean}
    WHERE pulocationid IS NOT NULL
    GROUP BY pulocationid, pickup
    WINDOW in_order AS (PARTITION BY pulocationid ORDER BY pickup)
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM steps
)
SELECT
    pulocationid,
    min(pickup) AS spell_start,
    max(pickup) AS spell_end,
    sum(n)::BIGINT AS n_pickups
FROM numbered
GROUP BY pulocationid, spell
