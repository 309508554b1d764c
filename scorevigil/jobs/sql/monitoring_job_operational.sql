WITH scored AS $operational_rows,
layout AS (SELECT 'Raw Data' AS weekly_output, FALSE AS blank_zeros, TRUE AS dollar_set),
periods AS (
    SELECT period, first_day + INTERVAL 1 MICROSECOND AS first_at, first_day + 30 AS end_at
    FROM (VALUES
        ('current_values', DATE '2019-12-16'),
        ('initial_values', (SELECT min(t)::DATE FROM scored)),
        ('prev30_values', DATE '2019-11-16'),
        ('baseline', DATE '2018-09-15')
    ) AS starts (period, first_day)
)
FROM $published_cells
