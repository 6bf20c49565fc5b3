WITH fields AS (SELECT * FROM ${csv_fields}),
counts AS (
    SELECT
        column_name,
        count(DISTINCT file_name) AS n_files,
        count(*) FILTER (field = '') AS n_empty,
        count(*) FILTER (field <> '') AS n_filled,
        count(*) FILTER (is_integer) AS n_integer,
        count(*) FILTER (is_decimal) AS n_decimal,
        count(*) FILTER (is_timestamp) AS n_timestamp,
        count(try_cast(field AS INTEGER)) FILTER (is_integer) AS n_32_bit,
        count(try_cast(field AS BIGINT)) FILTER (is_integer) AS n_64_bit
    FROM ${csv_columns} LEFT JOIN fields USING (file_name, column_name)
    WHERE file_name GLOB '*2020*.csv' AND column_name <> ''
    GROUP BY column_name
)
SELECT
    column_name,
    CASE n_filled
        WHEN 0 THEN 'string'
        WHEN n_32_bit THEN 'int'
        WHEN n_64_bit THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double'
        WHEN n_timestamp THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    n_files, n_empty, n_integer, n_decimal, n_timestamp,
    n_filled - n_integer - n_decimal - n_timestamp AS n_other
FROM counts
