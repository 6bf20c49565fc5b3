SELECT * EXCLUDE (vendorid, id) FROM raw_trips JOIN vendor_codes ON id = vendorid
