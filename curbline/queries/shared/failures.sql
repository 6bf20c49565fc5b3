-- One row for every rule that a raw trip fails.
SELECT trip_id, rule_no, rule_name
FROM ${raw}, ${rules}
WHERE NOT list_concat(passes, [
    coalesce(vendorid IN (SELECT id FROM vendor_codes), false),
    coalesce(payment_type IN (SELECT id FROM payment_codes), false),
    coalesce(trip_type IN (SELECT id FROM trip_codes), false)
])[rule_no]
