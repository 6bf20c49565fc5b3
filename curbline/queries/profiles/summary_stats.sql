WITH typed AS (
    SELECT
        column_name,
        value,
        CASE WHEN data_type IN ('string', 'timestamp_ntz') THEN value END AS text,
        CASE WHEN text IS NULL THEN try_cast(value AS DOUBLE) END AS number
    FROM ${source_columns} LEFT JOIN ${source_values} USING (column_name)
)
SELECT
    column_name,
    count(value) AS n_values,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value,
    min(text) AS min_text,
    max(text) AS max_text
FROM typed
GROUP BY column_name
