WITH pickups AS (SELECT pu_day, pu_hour FROM ${clean})
SELECT * FROM ${hour_matrix}
