SELECT raw_trips.*, trip_dur_second FROM raw_trips JOIN ${raw} USING (trip_id)
