WITH ranges AS (
    SELECT
        request_id AS id,
        coalesce(start_date, DATE '2019-12-31') AS first_day,
        coalesce(end_date, DATE '2020-12-31') AS final_day,
        CASE
            WHEN first_day NOT BETWEEN '2019-12-31' AND '2020-12-31' THEN 'out_of_bounds'
            WHEN final_day NOT BETWEEN '2019-12-31' AND '2020-12-31' THEN 'out_of_bounds'
            WHEN final_day - first_day < 30 THEN 'too_short'
            ELSE 'ok'
        END AS status
    FROM slice_requests
)
SELECT
    id AS request_id,
    status,
    if(status = 'ok', count(pu_date), NULL) AS n_trips,
    if(status = 'ok', coalesce(sum(total_amount), 0), NULL) AS income
FROM ranges
LEFT JOIN ${requested} ON request_id = id AND pu_date::DATE BETWEEN first_day AND final_day
GROUP BY id, status
