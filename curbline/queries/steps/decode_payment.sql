SELECT * EXCLUDE (payment_type, id) FROM raw_trips JOIN payment_codes ON id = payment_type
