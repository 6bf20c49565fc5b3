WITH selected AS (SELECT * FROM ${selected})
SELECT 'heatmap' AS panel, 7::BIGINT AS n_rows, count(*)::DOUBLE AS control_total FROM selected
UNION ALL SELECT 'income', count(DISTINCT pu_month), coalesce(sum(total_amount), 0) FROM selected
UNION ALL SELECT 'orders', count(DISTINCT pu_month), count(*) FROM selected
UNION ALL SELECT 'points', least(count(*), 50000), NULL FROM selected
UNION ALL SELECT 'zones', count(*), coalesce(sum(shape_area), 0) FROM zone_shapes
