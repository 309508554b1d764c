WITH periods (period, first_day, end_day) AS (VALUES
    ('current', DATE '2019-12-16', DATE '2020-01-15'),
    ('initial', (SELECT min(t)::DATE + 30 FROM $scored_loans), DATE 'infinity'),
    ('previous', DATE '2019-11-16', DATE '2019-12-16')
)
SELECT metric,
       max(value) FILTER (period = 'current') AS current_values,
       max(value) FILTER (period = 'initial') AS initial_values,
       max(value) FILTER (period = 'previous') AS prev30_values
FROM $period_values
GROUP BY metric
