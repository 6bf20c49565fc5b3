SELECT
    column_name,
    count(file_month) AS n_rows,
    count(file_month) FILTER (value IS NULL) AS n_null,
    count(file_month) FILTER (value IS NULL AND no_vendor) AS n_null_without_vendor,
    n_rows > 0 AND count(value) = 0 AS all_null
FROM ${source_columns} LEFT JOIN ${source_values} USING (column_name)
GROUP BY column_name
