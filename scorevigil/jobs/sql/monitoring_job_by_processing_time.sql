WITH scored AS $processing_rows,
layout AS (SELECT 'Raw Data' AS weekly_output, FALSE AS blank_zeros, FALSE AS dollar_set),
periods (period, first_at, end_at) AS (VALUES
    ('last30_values', DATE '2019-12-16', DATE '2020-01-15'),
    ('overall_values', (SELECT min(t)::DATE + 30 FROM scored), DATE 'infinity'),
    ('prev30_values', DATE '2019-11-16', DATE '2019-12-16'),
    ('baseline', DATE '2018-09-15', DATE '2018-11-14')
)
FROM $published_cells
