WITH pickups AS (
    SELECT day_index, pu_day, pu_hour FROM ${weekdays} LEFT JOIN ${selected} USING (pu_day)
)
SELECT * FROM ${hour_matrix} ORDER BY day_index
