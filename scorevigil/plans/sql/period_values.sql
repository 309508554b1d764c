-- The ten standard metrics in long form for `periods` (period, first_day, end_day); every metric appears.
WITH cases AS (
    SELECT *, struct_pack(period) AS g FROM $scored_rows JOIN periods ON t >= first_day AND t < end_day
)
SELECT metric, period, value
FROM $metric_names
LEFT JOIN (FROM $group_metrics UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (period, row_count))))) USING (name)
WHERE in_standard_set
