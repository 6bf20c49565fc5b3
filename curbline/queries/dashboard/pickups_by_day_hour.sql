SELECT pu_day, pu_hour, count(*) AS pu_count FROM ${clean} GROUP BY ALL ORDER BY pu_day, pu_hour
