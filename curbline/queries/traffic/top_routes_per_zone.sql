SELECT
    pulocationid,
    row_number() OVER (origin ORDER BY count(*) DESC, dolocationid)::INTEGER AS route_rank,
    dolocationid,
    count(*) AS n_trips,
    coalesce(sum(total_amount), 0) AS income,
    count(*) / sum(count(*)) OVER origin AS origin_share
FROM ${clean}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
WINDOW origin AS (PARTITION BY pulocationid)
QUALIFY route_rank <= 3
