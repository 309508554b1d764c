WITH periods (period, first_day, end_day) AS (VALUES
    ('current', DATE '2019-10-16', DATE '2019-11-15'),
    ('previous', DATE '2019-09-16', DATE '2019-10-16')
)
SELECT metric,
       max(value) FILTER (period = 'current') AS current_values,
       max(value) FILTER (period = 'previous') AS prev30_values,
       current_values - prev30_values AS difference
FROM $period_values
GROUP BY metric
