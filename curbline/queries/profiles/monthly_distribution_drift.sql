WITH observed AS (
    UNPIVOT (SELECT file_month AS month, trip_distance, fare_amount, trip_dur_minute FROM ${clean})
    ON trip_distance, fare_amount, trip_dur_minute INTO NAME measure VALUE value
),
pairs AS (
    SELECT month AS file_month, lag(month) OVER (ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT month FROM observed)
    QUALIFY previous_month IS NOT NULL
),
shares AS (
    SELECT
        file_month, measure, previous_month,
        count(*) FILTER (month = file_month) OVER pair AS n_trips,
        count(*) FILTER (month = previous_month) OVER pair AS n_previous,
        count(*) FILTER (month = file_month) OVER (pair ORDER BY value) / n_trips
            - count(*) FILTER (month = previous_month) OVER (pair ORDER BY value) / n_previous
            AS gap
    FROM pairs JOIN observed ON month IN (file_month, previous_month)
    WINDOW pair AS (PARTITION BY file_month, measure)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS drift FROM shares GROUP BY ALL
