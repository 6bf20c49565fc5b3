SELECT raw_trips.*, trip_dur_minute FROM raw_trips JOIN ${raw} USING (trip_id)
