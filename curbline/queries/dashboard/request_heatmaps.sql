WITH pickups AS (
    SELECT request_id, day_index, pu_day, pu_hour
    FROM (SELECT * FROM slice_requests, ${weekdays})
    LEFT JOIN ${requested} USING (request_id, pu_day)
)
SELECT * FROM ${hour_matrix}
