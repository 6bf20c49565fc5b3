SELECT
    trip_id,
    origin.borough AS pu_borough,
    origin.zone_name AS pu_zone,
    destination.borough AS do_borough,
    destination.zone_name AS do_zone,
    rate
FROM ${clean}
LEFT JOIN zone_lookup AS origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup AS destination ON destination.locationid = dolocationid
LEFT JOIN rate_codes ON id = ratecodeid
