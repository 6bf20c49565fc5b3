SELECT raw_trips.*, avg_velocity FROM raw_trips JOIN ${raw} USING (trip_id)
