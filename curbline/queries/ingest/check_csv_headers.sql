WITH declared AS (SELECT list(column_name ORDER BY column_no) AS wanted FROM ${source_columns}),
files AS (
    SELECT
        file_name,
        string_split(coalesce(max(line_text) FILTER (line_no = 1), ''), ',') AS header,
        count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS n_data_lines
    FROM trip_csv_lines
    GROUP BY file_name
)
SELECT
    file_name,
    file_name GLOB '*2020*.csv' AS selected,
    len(names)::INTEGER AS n_columns,
    coalesce(array_to_string(list_sort([n FOR n IN wanted IF n NOT IN names]), ','), '')
        AS missing_columns,
    coalesce(
        array_to_string(list_sort([n FOR n IN list_distinct(names) IF n NOT IN wanted]), ','), ''
    ) AS unknown_columns,
    names = wanted AS exact_layout,
    n_data_lines
FROM (SELECT *, [lower(trim(n, ' ')) FOR n IN header IF trim(n, ' ') <> ''] AS names FROM files),
    declared
