WITH dates AS (
    SELECT unnest(generate_series(DATE '2018-09-16', DATE '2020-01-15', INTERVAL 1 DAY))::DATE AS report_date
), cases AS (
    SELECT *, struct_pack(report_date) AS g FROM $scored_rows JOIN dates ON t >= report_date - 30 AND t < report_date
)
SELECT * EXCLUDE (auc_pr, auc_roc) REPLACE (coalesce(row_count, 0) AS row_count)
FROM dates
LEFT JOIN $group_metrics USING (report_date)
