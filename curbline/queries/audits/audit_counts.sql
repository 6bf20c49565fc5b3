SELECT audit, count(trip_id) AS n_rows
FROM (
    SELECT unnest([
        'null_vendor', 'dropoff_before', 'dropoff_after', 'year_straddlers', 'negative_amounts',
        'nonpositive_distance', 'under_metered', 'passenger_count', 'short_duration', 'overspeed'
    ]) AS audit
)
LEFT JOIN ${suspects} USING (audit)
GROUP BY audit
