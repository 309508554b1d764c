-- The cells of the three reports over `scored`. `periods` (period, first_at, end_at) has the columns of the
-- period report and the row 'baseline'; `layout` (weekly_output, blank_zeros, dollar_set) describes the variant.
WITH cases AS (
    SELECT scored.*, {'period': created_week::VARCHAR} AS g FROM scored
    UNION ALL
    SELECT scored.*, struct_pack(period) FROM scored JOIN periods ON t >= first_at AND t < end_at
), figures AS (
    FROM $all_group_metrics UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (period, row_count))))
), weeks AS (
    SELECT DISTINCT created_week::VARCHAR AS monday FROM scored
), names AS (
    FROM $metric_names JOIN layout ON IF(dollar_set, in_dollar_set, in_standard_set)
), cells (report, row_key, column_name, period, name, blank_zero) AS (
    SELECT weekly_output, monday, name, monday, name, blank_zeros
    FROM weeks JOIN names ON NOT (dollar_set AND contains(name, 'dollar'))
    UNION ALL
    SELECT 'Tables Data', metric, period, period, name, FALSE FROM names JOIN periods ON period != 'baseline'
    UNION ALL
    SELECT 'Baselines Data', monday, baseline_column, 'baseline', name, FALSE FROM weeks, names
)
SELECT report, row_key, column_name, IF(blank_zero AND value = 0, NULL, value) AS cell_value
FROM cells
LEFT JOIN figures USING (period, name)
