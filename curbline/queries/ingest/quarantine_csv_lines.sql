SELECT
    line_id, file_name, line_no,
    CASE
        WHEN n_fields < n_names THEN 'too_few_fields'
        WHEN n_fields > n_names THEN 'too_many_fields'
        ELSE 'unreadable_field'
    END AS reason,
    n_fields,
    coalesce(
        string_agg(column_name, ',' ORDER BY column_name) FILTER (field <> '' AND NOT readable), ''
    ) AS bad_columns
FROM ${csv_fields}
WHERE file_name GLOB '*2020*.csv'
GROUP BY line_id, file_name, line_no, n_fields, n_names
HAVING n_fields <> n_names OR bad_columns <> ''
