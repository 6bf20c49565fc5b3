SELECT trip_id, trip_distance, trip_dur_minute, avg_velocity
FROM ${suspects}
WHERE audit = 'overspeed'
