SELECT * EXCLUDE (file_month) FROM raw_trips WHERE vendorid IS NULL
