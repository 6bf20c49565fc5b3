SELECT
    coalesce(origin.borough, 'Unknown') AS pu_borough,
    coalesce(destination.borough, 'Unknown') AS do_borough,
    count(*) AS n_trips,
    coalesce(sum(total_amount), 0) AS income,
    median(trip_dur_minute) AS median_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS origin_share
FROM ${clean}
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
GROUP BY pu_borough, do_borough
