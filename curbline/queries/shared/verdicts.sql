-- Every raw trip with the first rule it fails, if any.
SELECT
    trip_id, file_month, vendorid,
    min(rule_no) AS rule_no,
    arg_min(rule_name, rule_no) AS rule_name
FROM raw_trips LEFT JOIN ${failures} USING (trip_id)
GROUP BY ALL
