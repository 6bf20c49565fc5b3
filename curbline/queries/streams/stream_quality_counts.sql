SELECT file_month, vendorid, coalesce(rule_name, 'kept') AS outcome, count(*) AS n_rows
FROM ${verdicts}
GROUP BY ALL
