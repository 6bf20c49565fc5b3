SELECT trip_id, trip_dur_second, trip_dur_minute, avg_velocity, doubtful FROM ${clean}
