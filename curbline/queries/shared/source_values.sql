-- One row per raw trip and source column, with the value as text.
SELECT * FROM (
    SELECT
        file_month,
        vendorid IS NULL AS no_vendor,
        COLUMNS(* EXCLUDE (trip_id, file_month))::VARCHAR
    FROM raw_trips
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month, no_vendor))))
