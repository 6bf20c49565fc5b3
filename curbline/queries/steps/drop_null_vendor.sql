SELECT * FROM raw_trips WHERE vendorid IS NOT NULL
