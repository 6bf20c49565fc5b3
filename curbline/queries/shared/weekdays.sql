-- The days of the week in order.
SELECT * FROM (VALUES
    (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'), (6, 'Sat'), (7, 'Sun')
) AS weekdays(day_index, pu_day)
