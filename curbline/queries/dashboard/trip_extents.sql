SELECT max(trip_distance) AS max_distance, max(trip_dur_minute) AS max_minutes FROM ${clean}
