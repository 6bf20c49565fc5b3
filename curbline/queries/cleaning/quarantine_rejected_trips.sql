SELECT trip_id, file_month, rule_no, rule_name FROM ${verdicts} WHERE rule_no IS NOT NULL
