-- A relation `pickups` counted into one column per `pu_hour`, grouped by its other columns.
SELECT
    * EXCLUDE (pu_hour),
    nullif(count_if(pu_hour = 0), 0)::BIGINT AS h00,
    nullif(count_if(pu_hour = 1), 0)::BIGINT AS h01,
    nullif(count_if(pu_hour = 2), 0)::BIGINT AS h02,
    nullif(count_if(pu_hour = 3), 0)::BIGINT AS h03,
    nullif(count_if(pu_hour = 4), 0)::BIGINT AS h04,
    nullif(count_if(pu_hour = 5), 0)::BIGINT AS h05,
    nullif(count_if(pu_hour = 6), 0)::BIGINT AS h06,
    nullif(count_if(pu_hour = 7), 0)::BIGINT AS h07,
    nullif(count_if(pu_hour = 8), 0)::BIGINT AS h08,
    nullif(count_if(pu_hour = 9), 0)::BIGINT AS h09,
    nullif(count_if(pu_hour = 10), 0)::BIGINT AS h10,
    nullif(count_if(pu_hour = 11), 0)::BIGINT AS h11,
    nullif(count_if(pu_hour = 12), 0)::BIGINT AS h12,
    nullif(count_if(pu_hour = 13), 0)::BIGINT AS h13,
    nullif(count_if(pu_hour = 14), 0)::BIGINT AS h14,
    nullif(count_if(pu_hour = 15), 0)::BIGINT AS h15,
    nullif(count_if(pu_hour = 16), 0)::BIGINT AS h16,
    nullif(count_if(pu_hour = 17), 0)::BIGINT AS h17,
    nullif(count_if(pu_hour = 18), 0)::BIGINT AS h18,
    nullif(count_if(pu_hour = 19), 0)::BIGINT AS h19,
    nullif(count_if(pu_hour = 20), 0)::BIGINT AS h20,
    nullif(count_if(pu_hour = 21), 0)::BIGINT AS h21,
    nullif(count_if(pu_hour = 22), 0)::BIGINT AS h22,
    nullif(count_if(pu_hour = 23), 0)::BIGINT AS h23
FROM pickups
GROUP BY ALL
