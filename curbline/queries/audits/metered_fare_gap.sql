SELECT
    ratecodeid,
    list_max([miles FOR miles IN [0, 1, 2, 5, 10, 20, 40] IF trip_distance > miles]) AS over_miles,
    count(*) AS n_trips,
    count(*) FILTER (abs(fare_amount) < metered_fare) AS n_below,
    sum(greatest(metered_fare - abs(fare_amount), 0)) AS shortfall
FROM ${raw}
WHERE n_passed >= 4
GROUP BY ratecodeid, over_miles
