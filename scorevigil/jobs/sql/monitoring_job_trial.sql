WITH scored AS $trial_rows,
layout AS (SELECT 'Charts Data' AS weekly_output, TRUE AS blank_zeros, TRUE AS dollar_set),
periods (period, first_at, end_at) AS (VALUES
    ('current_values', DATE '2019-12-16', DATE '2020-01-15'),
    ('initial_values', (SELECT min(t)::DATE + 30 FROM scored), (SELECT min(t)::DATE + 60 FROM scored)),
    ('prev30_values', DATE '2019-11-16', DATE '2019-12-16'),
    ('baseline', DATE '2018-09-15', (SELECT min(t)::DATE + 60 FROM scored))
)
FROM $published_cells
