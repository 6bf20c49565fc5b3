WITH selected AS (SELECT * FROM ${selected}),
layer AS (
    SELECT
        locationid,
        sum(shape_area) / 1e6 AS area_km2,
        (SELECT count(*) FROM selected WHERE pulocationid = locationid) AS n_pickups,
        (SELECT count(*) FROM selected WHERE dolocationid = locationid) AS n_dropoffs,
        (SELECT coalesce(sum(total_amount), 0) FROM selected WHERE pulocationid = locationid)
            AS income
    FROM zone_shapes
    WHERE locationid IS NOT NULL
    GROUP BY locationid
)
SELECT *, if(area_km2 > 0, n_pickups / area_km2, NULL) AS pickups_per_km2 FROM layer
