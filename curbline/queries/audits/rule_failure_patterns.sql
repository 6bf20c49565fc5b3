WITH patterns AS (
    SELECT
        total_amount,
        coalesce(string_agg(rule_name, ',' ORDER BY rule_no), '') AS failed_rules,
        count(rule_no)::INTEGER AS n_rules
    FROM raw_trips LEFT JOIN ${failures} USING (trip_id)
    GROUP BY trip_id, total_amount
)
SELECT failed_rules, n_rules, count(*) AS n_rows, coalesce(sum(abs(total_amount)), 0) AS amount
FROM patterns
GROUP BY ALL
