SELECT count(*) AS n_rows, (SELECT count(*)::INTEGER FROM (DESCRIBE raw_trips)) AS n_columns
FROM raw_trips
