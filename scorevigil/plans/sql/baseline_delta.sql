WITH periods (period, first_day, end_day) AS (VALUES
    ('launch', DATE '2018-09-15', DATE '2018-11-14'),
    ('current', DATE '2019-12-16', DATE '2020-01-15')
)
SELECT metric,
       max(value) FILTER (period = 'launch') AS baseline_value,
       max(value) FILTER (period = 'current') AS current_value,
       abs(current_value - baseline_value) AS absolute_difference
FROM $period_values
GROUP BY metric
