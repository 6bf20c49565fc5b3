SELECT
    rules.rule_no,
    rules.rule_name,
    count(trip_id) AS n_in,
    count(trip_id) FILTER (verdicts.rule_no = rules.rule_no) AS n_dropped,
    n_in - n_dropped AS n_out
FROM ${rules} AS rules
LEFT JOIN ${verdicts} AS verdicts ON coalesce(verdicts.rule_no, 11) >= rules.rule_no
GROUP BY rules.rule_no, rules.rule_name
