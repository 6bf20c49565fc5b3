WITH fields AS (
    SELECT *, nullif(field, '') AS value
    FROM ${csv_fields}
    WHERE file_name GLOB '*2020*.csv'
),
types AS (
    SELECT
        column_name,
        CASE count(value)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(value AS INTEGER)) FILTER (is_integer) THEN 'int'
            WHEN count(try_cast(value AS BIGINT)) FILTER (is_integer) THEN 'bigint'
            WHEN count(*) FILTER (is_integer OR is_decimal) THEN 'double'
            WHEN count(*) FILTER (is_timestamp) THEN 'timestamp'
            ELSE 'string'
        END AS stored_type
    FROM ${csv_columns} LEFT JOIN fields USING (file_name, column_name)
    WHERE file_name GLOB '*2020*.csv' AND column_name <> ''
    GROUP BY column_name
),
cells AS (
    SELECT
        file_name, column_name, stored_type, n_rows, value,
        CASE WHEN stored_type IN ('string', 'timestamp') THEN value END AS as_text,
        CASE WHEN as_text IS NULL THEN try_cast(value AS DOUBLE) END AS as_number
    FROM (SELECT file_name, count(DISTINCT line_id) AS n_rows FROM fields GROUP BY file_name)
    CROSS JOIN types
    LEFT JOIN fields USING (file_name, column_name)
)
SELECT
    file_name,
    column_name,
    stored_type AS data_type,
    n_rows,
    count(value) AS n_values,
    min(as_number) AS min_value,
    max(as_number) AS max_value,
    sum(abs(as_number)) AS abs_sum,
    min(as_text) AS min_text,
    max(as_text) AS max_text
FROM cells
GROUP BY ALL
