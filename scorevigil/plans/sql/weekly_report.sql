WITH cases AS (SELECT *, struct_pack(created_week) AS g FROM $scored_rows)
SELECT * EXCLUDE (row_count) FROM $group_metrics
