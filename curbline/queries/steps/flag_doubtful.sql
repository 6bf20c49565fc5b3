SELECT raw_trips.*, doubtful FROM raw_trips JOIN ${raw} USING (trip_id)
