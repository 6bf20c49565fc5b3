-- One row per data line and header name, with what its field can be read as.
SELECT
    line_id, file_name, line_no, column_name, data_type, n_names,
    len(fields)::INTEGER AS n_fields,
    coalesce(trim(fields[position], ' '), '') AS field,
    regexp_full_match(field, '-?[0-9]+') AS is_integer,
    regexp_full_match(field, '-?([0-9]+\.[0-9]*|\.[0-9]+)') AS is_decimal,
    regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND coalesce(year(try_cast(field AS TIMESTAMP)) > 0, false) AS is_timestamp,
    CASE data_type
        WHEN 'int' THEN is_integer AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN is_integer AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'double'
            THEN (is_integer OR is_decimal) AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN 'timestamp_ntz' THEN is_timestamp
        ELSE field <> ''
    END AS readable
FROM (SELECT *, string_split(line_text, ',') AS fields FROM trip_csv_lines)
JOIN ${csv_columns} USING (file_name)
LEFT JOIN ${source_columns} USING (column_name)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
