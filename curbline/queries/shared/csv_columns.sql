-- The position of each name in each file's header; the first of repeated names counts.
SELECT file_name, lower(trim(name, ' ')) AS column_name, min(position) AS position, n_names
FROM (
    SELECT file_name, len(names) AS n_names, unnest(names) AS name,
        generate_subscripts(names, 1) AS position
    FROM (SELECT *, string_split(line_text, ',') AS names FROM trip_csv_lines WHERE line_no = 1)
)
GROUP BY ALL
