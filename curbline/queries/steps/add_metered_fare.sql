SELECT raw_trips.*, metered_fare FROM raw_trips JOIN ${raw} USING (trip_id)
