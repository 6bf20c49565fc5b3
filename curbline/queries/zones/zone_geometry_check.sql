WITH polygons AS (
    SELECT objectid, unnest([[r FOR r IN p IF r IS NOT NULL] FOR p IN geometry]) AS rings
    FROM zone_shapes
),
rings AS (
    SELECT
        objectid,
        generate_subscripts(rings, 1) AS ring_no,
        unnest([[v FOR v IN r IF v.x + v.y IS NOT NULL] FOR r IN rings]) AS ring
    FROM polygons
),
measured AS (
    SELECT *, abs(list_sum([
        (ring[i].x - ring[i % len(ring) + 1].x)
            * (ring[i].y + ring[i % len(ring) + 1].y - 2 * ring[1].y)
        FOR i IN range(1, len(ring) + 1)
    ])) / 2 AS area
    FROM rings
)
SELECT
    objectid,
    locationid,
    coalesce(any_value(list_count(geometry)), 0)::INTEGER AS n_polygons,
    count(ring)::INTEGER AS n_rings,
    coalesce(sum(len(ring)), 0)::INTEGER AS n_vertices,
    count(*) FILTER (ring[1] <> ring[-1])::INTEGER AS n_open_rings,
    coalesce(sum(if(ring_no = 1, area, -area)), 0) AS area_m2,
    if(area_m2 > 0, shape_area / area_m2, NULL) AS area_ratio
FROM zone_shapes LEFT JOIN measured USING (objectid)
GROUP BY objectid, locationid, shape_area
